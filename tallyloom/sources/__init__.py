"""Readers for statement folders, and readers and writers for stored tables."""

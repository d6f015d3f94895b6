"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize, pack, shard.

Operators take DataFrames, read only their documented columns and ignore all others, regardless of
their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

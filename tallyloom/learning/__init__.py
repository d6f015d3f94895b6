"""Models trained on the ledger, with training and inference expressed as joins and aggregations."""

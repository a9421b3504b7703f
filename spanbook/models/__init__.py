"""Statistical and ML models trained on the tables. Each module ends with its named query.

Identical observations are aggregated into weighted rows before training, so the training set
scales with the size of the catalog, the date range or the headcount rather than with event volume.
"""

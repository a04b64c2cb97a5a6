"""Models trained with MLlib.

Training data is pre-aggregated into weighted rows, so the large tables are scanned once regardless of
how many iterations the optimizer runs.
"""

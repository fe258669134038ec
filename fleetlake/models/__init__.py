"""Models trained on position data: forecasting, imputation, clustering and fault scoring.

They are trained on all rows, mostly with aggregations, and applied with joins.
"""

"""Outcome model training, scoring and evaluation. Rows stay on the executors; only weights and aggregates are sent."""

"""Operators: feature aggregates, cohort, splits, preprocessing, models and metrics."""

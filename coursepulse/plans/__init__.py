"""Composed jobs: the feature dataset, model evaluation and the runnable queries."""

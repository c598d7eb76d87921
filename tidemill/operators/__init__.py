"""Reusable DataFrame operators: checks, profiling, features, models, evaluation."""

"""Batch jobs that take DataFrames and a store. Each is safe to rerun after an interruption."""

"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; ``queries`` applies each one to a directory of tables. Nothing else in the
library depends on this package.
"""

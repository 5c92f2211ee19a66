"""Row-level column expressions for formulas and data formats."""

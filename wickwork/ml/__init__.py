"""Train, save and apply classifiers, either pooled across all products or one per product."""

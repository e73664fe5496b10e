"""Column functions used by the loaders, builders and reports."""

"""Enrichment from the lookup sheets: list prices and seeded imputation of missing values."""

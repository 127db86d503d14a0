"""Lazy DataFrame operators: cleaning, enrichment, features, ranking and time series."""

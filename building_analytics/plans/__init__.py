"""Whole jobs built from the operators: the daily refresh, the registry store and named jobs."""

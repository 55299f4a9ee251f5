"""Reusable dimensional-modelling operators: keys, lookups, unnesting, checks."""

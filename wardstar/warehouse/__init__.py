"""Transformations that build the star schema tables from the source tables."""

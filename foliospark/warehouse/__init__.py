"""Transformations from raw feeds to the star schema: cleaning, dimensions, facts and holdings."""

"""Transformations that build the city map, clean listings and area profiles from raw records."""

"""Demographic segmentation, look-alike search and success prediction from area profiles."""

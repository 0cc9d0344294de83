"""Incremental batch processing of listing updates and new income releases."""

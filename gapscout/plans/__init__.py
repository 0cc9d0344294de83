"""The staged batch pipeline from raw files to published marts."""

"""Incremental forms of the mart jobs over order lines that keep landing."""

"""Readers of the hot store, the archive and the response landing table."""

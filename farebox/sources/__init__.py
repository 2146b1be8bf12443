"""Readers: stored tables, landed monthly trip files and lookup seeds."""

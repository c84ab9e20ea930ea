"""Discover, validate and parse published files."""

"""Streaming jobs over delivery folders."""

"""Typed sources and layer tables."""

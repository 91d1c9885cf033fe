"""Spatial analyses based on coordinates instead of city names."""

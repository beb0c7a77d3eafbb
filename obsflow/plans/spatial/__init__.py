"""Spatial jobs based on the distances between stations."""

"""Spatial analysis: pooled rates, clusters, cross-border spread and municipality code changes."""

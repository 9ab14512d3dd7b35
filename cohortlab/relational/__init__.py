"""Joins, grids, running totals and connected components that stay distributed under heavy key skew."""

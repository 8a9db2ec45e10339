"""Reusable DataFrame transformations that stay distributed under key skew."""

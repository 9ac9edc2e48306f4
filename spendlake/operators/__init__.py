"""Skew-resistant join, aggregation and window operators."""

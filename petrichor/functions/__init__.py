"""Scalar column expressions and a few aggregates."""

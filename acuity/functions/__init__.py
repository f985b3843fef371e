"""Scalar column expressions and the clinical preset."""

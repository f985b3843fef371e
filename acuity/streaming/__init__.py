"""Structured Streaming versions of the rollup, lab-correction and scoring jobs."""

"""Cohort mortality-risk analytics on Spark: features, scoring, evaluation and explanation."""

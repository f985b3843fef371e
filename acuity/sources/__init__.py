"""Readers and writers for the clinical tables, models and documents."""

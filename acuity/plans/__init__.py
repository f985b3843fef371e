"""Jobs and queries: operators composed over a table location."""

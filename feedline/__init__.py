"""Spark jobs for two event-stream applications: a risk-score feed and a transit status feed."""

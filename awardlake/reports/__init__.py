"""Audit, analytics and approximate reports on the data lake tables."""

"""Composed plans: the dashboard view refreshes and the report table set."""

"""Structured Streaming jobs that keep listings, budgets and monitors up to date."""

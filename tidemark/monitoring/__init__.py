"""Sync health, cost and forecast reports built from the run log."""

"""Readers for input tables, paginated API responses, JSON snapshots and CSV exports."""

"""Data quality rules, and audits of the raw feeds and the keyword map."""

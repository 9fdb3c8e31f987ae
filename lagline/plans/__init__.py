"""Data models: staged feeds (bronze), matches (silver) and lag marts (gold)."""

"""Generic DataFrame operators with no recall- or outbreak-specific logic."""

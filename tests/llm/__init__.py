"""Tests for the corpus operators. All text they generate is synthetic."""

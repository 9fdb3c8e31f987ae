"""Measure the lag between foodborne outbreaks and matching product recalls with Spark."""

__version__ = "0.1.0"

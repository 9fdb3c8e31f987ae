"""Batch jobs run by a scheduler: ingest, load, build, weekly refresh and backfill."""

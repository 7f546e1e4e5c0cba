"""Batch jobs that read a folder and write or update one: ingest checks, full builds and incremental updates."""

"""Batch jobs that read stores, write to them in a restart-safe order and log to the journal."""

"""Validated, idempotent loading and publishing of student records on Spark."""

__version__ = "0.1.0"

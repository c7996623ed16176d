"""Structured Streaming versions of the load and publish jobs, and live tables that monitor them."""

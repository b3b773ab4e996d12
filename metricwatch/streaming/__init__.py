"""Structured Streaming monitors and the idempotent verdict sink."""

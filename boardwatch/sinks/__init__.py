"""Atomic, idempotent writers: partial output is never visible and retries add no duplicates."""

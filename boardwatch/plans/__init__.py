"""Batch jobs: reports, table maintenance and model training."""

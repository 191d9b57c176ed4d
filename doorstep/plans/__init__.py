"""Scheduled batch jobs: loading items, training, publishing, scoring and backfilling."""

"""Batch jobs that modify stored data: backfills and archive maintenance."""

"""Scheduled reports over the archive."""

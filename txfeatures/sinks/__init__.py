"""Sinks for time-partitioned files, keyed tables, the key-value store and the feature history."""

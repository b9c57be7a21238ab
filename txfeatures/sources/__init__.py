"""Data sources: tables, topics, archive directories and the schema registry."""

"""Read-only audits of the topic, the archive, the history and the key-value store."""

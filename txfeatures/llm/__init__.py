"""Text preprocessing for language model training: corpus cleaning, deduplication and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns are ignored regardless of name, and null text is treated as empty. Rows that share a
``doc_id``, including null, are expected to be exact duplicates.
"""

"""Preparing text for language-model training: filtering, deduplication, mixing, sharding and encoding.

Operators take a table of documents (``doc_id``, ``text`` and any further
columns) or of chat turns and work on whole texts of any length. A missing
text counts as empty unless an operator says otherwise.
"""

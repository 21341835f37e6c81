"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in coldfit imports this package.
"""

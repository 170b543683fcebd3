"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

Operators read only the columns they specify, usually ``doc_id`` and ``text``, so other columns never cause name
collisions. Null text is treated as an empty string. Nothing else in the library depends on this package.
"""

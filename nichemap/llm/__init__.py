"""Operators that turn a crawled corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Nothing else in the
library depends on this package.
"""

"""Corpus preprocessing for language model training: filtering, deduplication, mixing and packing.

Document tables have an integer ``doc_id`` and a ``text`` column; some operators also need ``lang``
or ``source``. Vector tables have an integer ``vec_id`` and an ``embedding`` column. Nothing else in
the library depends on this package.
"""

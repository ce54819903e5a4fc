"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and search.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Operators that score or encode
documents ignore all other columns. Operators that filter or rewrite them pass other columns through,
except that an output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""

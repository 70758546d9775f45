"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with a general interface and, at its end, a thin
query over the ``documents``, ``pages`` or ``embeddings`` table. Nothing else in
the library imports this subpackage.
"""

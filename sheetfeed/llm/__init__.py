"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` columns, or are functions of a text column. Null
text is treated as empty. The rest of the library does not depend on this package.
"""

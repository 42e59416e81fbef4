"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenisation and search.

Operators take document DataFrames with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, they preserve all input rows and columns, and output columns
overwrite existing columns of the same name. Nothing else in the library depends on this package.
"""

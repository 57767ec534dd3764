"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take DataFrames with ``doc_id`` (bigint) and ``text``
(string). Each row is one document, null text is treated as empty, and an empty input gives an empty
result. Operators that add columns overwrite input columns of the same name and preserve the rest;
operators that produce new rows ignore all other columns.
"""

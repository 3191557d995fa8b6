"""Text corpus preprocessing for language model training.

The operators take and return document DataFrames with at least ``doc_id`` and ``text``
columns. Every operator handles texts of any length without truncation and returns an empty
result for empty input. Extra columns are passed through or ignored, regardless of their names.
The rest of the library does not depend on this package.
"""

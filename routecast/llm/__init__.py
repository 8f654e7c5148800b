"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Unless
an operator documents otherwise, these conventions apply:

- Reports return one row per input row, including duplicate rows and rows with a null id.
- Filters and rewrites preserve the input columns.
- Other columns are never read, regardless of their names.
- Empty input produces empty output, and texts of any length are processed without truncation.
"""

"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take DataFrames with an integer ``doc_id`` and a ``text``
column. Reporting operators ignore all other columns. Operators that filter or transform documents
pass all other columns through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""

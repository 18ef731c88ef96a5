"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, an operator takes a DataFrame with
`doc_id` and `text` columns, returns one row per input row, and treats null text as an empty string. Columns listed
in `keep` are passed through ahead of the operator's output columns, and all others are ignored. On a name
collision, the operator's column takes precedence.
"""

"""Operators that turn a table of documents into training data for language models.

They take a DataFrame with an integer `doc_id` and a `text` column, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each input row yields one output row, so duplicates are kept and empty input gives empty output.
- Other columns pass through, but are overwritten by any output column with the same name.
"""

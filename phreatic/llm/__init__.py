"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- Documents are rows with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- Each input row produces its own result, so duplicates are preserved and empty input gives empty output.
- Texts are never truncated. A task needs memory for one Arrow batch, or for one text if that is larger.
- Other columns are passed through or ignored. An input column with the same name as an output column is replaced.
"""

"""Operators that turn raw text and web pages into training data for language models.

A *document* is a row with the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- IDs may be null or duplicated, and every row gets its own result;
- other columns pass through unchanged, except that an output column overwrites one of the same name;
- empty input produces empty output.

Nothing else in the library depends on this package.
"""

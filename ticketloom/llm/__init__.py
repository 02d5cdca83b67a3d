"""Operators that turn a large document corpus into training data for language models.

``queries`` applies them to stored tables. All except ``hard_negatives`` take a DataFrame with an
integer ``doc_id`` and a ``text``, and return its rows with added columns. They share this contract:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the expected schema.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Each row is a separate document, even if its id is null or duplicated. Where order matters, null
  ids sort last and rows with the same id are ordered by a content hash.
"""

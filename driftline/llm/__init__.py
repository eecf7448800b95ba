"""Text preprocessing for language-model training: filtering, deduplication, scoring, packing and binary output.

Every operator takes a DataFrame with ``doc_id`` (bigint) and ``text`` (string) columns. Unless its docstring says
otherwise, edge cases are handled as follows:

- Null text is treated as an empty string, and long texts are never truncated.
- A null ``doc_id`` is kept and sorts last. Rows with the same id but different text are distinct documents.
- Rows with the same id and text are duplicates of one document, and each gets the same result.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. When passed through, they are overwritten by any new column of the same name.
"""

"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. The following
rules apply to all operators, and each docstring describes how they affect its output:

- Null text is treated as empty, and text is never truncated.
- Row-wise operators return every row, including rows with null or duplicate IDs.
- Cross-document operators identify documents by ID and drop rows with a null ID.
- Extra columns never affect the result. An input column with the same name as an output column is overwritten.
- Empty input produces empty output.
"""

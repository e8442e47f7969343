"""Text corpus preprocessing for language model training.

Most operators take a DataFrame with ``doc_id`` and ``text`` and return one row per input row, with
result columns added. They handle edge cases consistently:

- Other columns pass through, including nulls. Result columns overwrite columns of the same name.
- Null text is treated as empty, and an empty table produces an empty result.
- Texts are processed in full. Memory usage scales with the longest text, not the table size.
- Each row is a separate document, even if its ``doc_id`` is null or not unique. Repeated rows are
  therefore treated as duplicate documents.

Intermediate tables are written to ``spark.checkpoint.dir`` so that results survive executor loss.
"""

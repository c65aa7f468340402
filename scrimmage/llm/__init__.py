"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenisation and packing.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and handle edge cases consistently:

- Null text is treated as empty, and long texts are never truncated.
- Other columns are ignored, so their names and null values have no effect.
- Empty input produces an empty result with the usual schema.
- Per-document operators return one row per input row, regardless of its id.
- Cross-document operators require ids. They drop rows with a null id and deduplicate by id, keeping the
  lexicographically greatest text.
"""

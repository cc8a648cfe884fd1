"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as empty. Text is never truncated.
- `doc_id` may be null or duplicated. Rows with the same `doc_id` and text count as one document and
  get the same result unless an operator states otherwise. Documents are ordered by `doc_id`, nulls
  first, with ties broken by a hash of the text.
- Operators that add columns pass all other columns through, overwriting any that share a result's
  name. Operators that return a new table, such as groups or rankings, ignore extra columns.
- Empty input produces an empty result with the usual schema.
"""

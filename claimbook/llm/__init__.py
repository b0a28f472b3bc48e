"""Operators that turn crawled documents into training data for language models.

All operators take and return DataFrames and follow these conventions:

- Texts are never truncated. Null text is treated as empty unless an operator documents otherwise,
  and invalid UTF-8 bytes are read as U+FFFD.
- Columns that an operator doesn't read pass through, regardless of name. An output column
  overwrites an existing column with the same name.
- Ids may be null or duplicated. Where rows must be distinguished, a *document* is identified by
  its id and text, and documents are ordered by id, nulls last.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed as tables under ``spark.checkpoint.dir``, so losing an
  executor only requires rerunning its active tasks.
"""

"""Operators that turn a web crawl into training data for language models.

Each module implements one operator, and ``queries`` applies them to a folder of tables. Shared conventions:

- Documents have ``doc_id`` and ``text`` columns. Null text is treated as empty.
- ``with_...`` operators add columns to every row, including duplicates, and overwrite input columns of the same name.
  ``keep_...`` and ``drop_...`` operators filter rows and leave all columns unchanged.
  Other operators define their own output schema and ignore unused input columns.
- Empty input produces an empty result with the usual schema.
"""

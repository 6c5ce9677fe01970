"""Prepare a text corpus for training a language model.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, every operator follows these conventions:

- All input rows and columns are preserved. An added column overwrites any input column of the same
  name; no other column names are reserved.
- Null text is treated as an empty string, and a null id as a regular id value.
- Rows with the same id and text are treated as one document and receive the same result.
- Empty input produces an empty result with the usual schema.
- Words, n-grams and lines are compared by their 64-bit hashes.
"""

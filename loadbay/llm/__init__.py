"""Prepare text for training language models: filter, deduplicate, scrub, tokenize and pack it.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. They
all handle edge cases as follows, and their docstrings cover any operator-specific behavior:

- Null text is treated as empty, and text of any length is processed without truncation.
- A null ``doc_id`` passes through like any other. Each row is a separate document, so a repeated
  row counts as a duplicate.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of their names. Reports omit them. Operators that
  return documents preserve them, but an added column overwrites an existing one of the same name.

Nothing else in loadbay imports this package.
"""

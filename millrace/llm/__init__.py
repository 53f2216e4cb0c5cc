"""Operators that turn a raw corpus into training data for language models.

All operators follow these conventions and document any additional edge cases:

* A corpus has the columns ``doc_id`` (an integer) and ``text``. Null text is treated as an empty string.
* Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
* Texts are never truncated, and an empty corpus produces an empty result.
* Other columns are never read. Functions named ``with_...`` pass them through, overwriting any that have
  the same name as an output column.
* When documents are ranked by ID, null IDs sort last; see ``rows.doc_id_or_surrogate``.

Nothing else in the library imports this package.
"""

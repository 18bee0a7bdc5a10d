"""Text corpus preparation for language model training. Nothing else in the package depends on this subpackage.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and follow these conventions:

* Texts are never truncated. A null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
* Row-wise operators add their columns to every input row, including duplicates.
  Existing columns with the same names are replaced and all others pass through.
* Operators that compare or aggregate read only the columns they name and return one row per id. Rows that
  share an id are treated as duplicates of one document, and a null id is replaced by a large id derived from the text.
* An empty input produces an empty result with the usual schema.
"""

"""Operators that turn a corpus of documents into training data for language models.

Documents have a ``doc_id`` and a ``text``; some operators also read ``lang`` or ``source``. Unless
an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* each row is a separate document, even if its id is null or duplicated;
* other columns are ignored, regardless of name. An operator that passes through its input columns
  overwrites any that share a name with its output columns;
* empty input produces empty output.

Python workers process each partition in batches, so memory usage depends on the longest text
rather than on partition size.
"""

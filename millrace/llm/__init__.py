"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators handle edge cases consistently:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* A row is identified by its id and text. Duplicate rows get the same result, and rows that share an id but differ in
  text get separate results.
* Rows with a null id are scored, scanned and packed as usual, but are never considered duplicates of other rows.
* Extra columns are ignored, regardless of their names. Filter functions pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

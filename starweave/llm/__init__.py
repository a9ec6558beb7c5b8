"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and follows the same rules:

- Null text is treated as an empty string, and texts are never truncated.
- A null ``doc_id`` is handled like any other ID and sorts first.
- Other columns never affect the result. An added column overwrites any input column of the same
  name; functions that only drop rows or lines preserve all columns.
- Empty input gives an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

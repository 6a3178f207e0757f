"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. All of its operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Columns that an operator does not use pass through unchanged, regardless of their names. An input
  column with the same name as an output column is overwritten.
- Results do not depend on how the input is partitioned, except among rows that share an id.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

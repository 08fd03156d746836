"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame and the names of its id and text columns. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Operators that add columns preserve all rows and all other columns. An existing column with the
  same name as an added one is overwritten. Duplicate rows get identical results.
- Empty input produces an empty result with the usual schema.

Nothing else in `carewalk` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

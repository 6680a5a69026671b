"""Operators for preprocessing a text corpus for language model training.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as an empty string, and long text is never truncated.
- Each input row produces one output row: duplicates are kept and empty input gives empty output.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- "Earlier" means a smaller `doc_id`. Rows with the same ID are one document, which is never a
  duplicate of itself. Rows with a null ID are excluded from comparisons.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

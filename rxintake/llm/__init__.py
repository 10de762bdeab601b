"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a
``text`` column, and returns the same rows with result columns added. For all operators:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or non-unique. Each row is a document, so a repeated row is a duplicate.
- Other columns pass through, unless replaced by a result column of the same name.
- Empty input produces an empty result with the same schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

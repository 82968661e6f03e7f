"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with an integer `doc_id` and a `text`, and handle edge cases consistently:

- A null text is treated as empty, and a null `doc_id` is treated as a regular id.
- Every input row gets a result, including duplicate rows and rows that share an id.
- Operators read only the columns they document, so extra columns cannot cause name collisions.
- An empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Every operator processes whole documents,
treats null text as empty, and selects its input columns first, so extra columns cannot cause name collisions.

The rest of cinetally does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not cinetally itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

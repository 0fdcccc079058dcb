"""Operators that turn a raw text corpus into training data for language models.

Documents have `doc_id` and `text` columns; null text is treated as empty. Operators that compute
metrics return `doc_id` and their metric columns, one row per input row. Operators that filter or
transform documents preserve the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

Document operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, they return one row per
input row (including duplicates), treat null text as empty, process text without truncation, and pass extra columns
through. Output columns overwrite input columns of the same name. Offsets are in code points and are end-exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

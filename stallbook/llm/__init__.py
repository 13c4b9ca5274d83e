"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and pack.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Other columns are
ignored or passed through. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

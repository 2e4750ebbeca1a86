"""Operators that prepare text corpora for training language models.

Unless otherwise noted, documents are rows with an integer `doc_id` and a `text` column. Additional
columns with any names are allowed. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

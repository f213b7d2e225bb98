"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise, null text is
treated as empty, each row is evaluated on its own text even if its id is null or duplicated, empty input
produces empty output, and other columns pass through unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

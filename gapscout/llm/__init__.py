"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that return documents
preserve extra input columns, overwriting any that share a name with an output column. All other
operators ignore extra columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its functions ship with tasks and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

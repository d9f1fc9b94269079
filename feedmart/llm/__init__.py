"""Operators that prepare text for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that add columns overwrite
existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

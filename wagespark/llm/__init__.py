"""Cleaning, measuring and mixing text collections for language-model training.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs`` applies
them to the ``documents``, ``benchmark``, ``labels`` and ``pages`` tables of a
data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get the package's functions with the job, so executors need no copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Those named ``with_*`` preserve all input
rows and columns and add their own columns, replacing any input column of the same name. The numerical routines
that run on executors are in :mod:`tillroll.llm.kernels`, and :mod:`tillroll.llm.jobs` applies each operator to a
data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

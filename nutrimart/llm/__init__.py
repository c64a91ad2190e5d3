"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to the tables
of a folder. Steps that run Python on executors ship their code with the job, so the executors
need NumPy, pandas and Arrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

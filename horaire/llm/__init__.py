"""Operators that prepare text corpora for training language models.

Each module holds one operator and the job ``(spark, data_dir) -> DataFrame`` that
applies it to its whole input table. Functions that run inside tasks are shipped
with the plan, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

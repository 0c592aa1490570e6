"""Operators that prepare text corpora for training language models.

Functions that run on executors are sent along with each job, so a cluster
needs numpy, pyarrow and xxhash but no installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

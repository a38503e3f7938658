"""Operators that prepare text corpora for training language models.

Functions that run on executors travel there by value, so the package needs to
be installed only where the driver runs.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

"""Preparing text collections as training data: deduplication, filtering, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparation of large text collections for training language models.

Executors need no copy of this package: its functions travel to them by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

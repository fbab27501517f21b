"""LLM training data preparation: filtering, deduplication, mixing, tokenization and search.

Nothing else in termkin depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Training data preparation for language models.

This package uses only the library's shared helpers, and no other package depends on it.
"""

from pyspark import cloudpickle

import garimpo

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(garimpo)

"""Text preprocessing for language model training: filtering, deduplication, mixing and encoding.

Operators expect `doc_id` (long) and `text` columns and document any other required columns. Those
that pass input columns through overwrite any that share a name with an output column; temporary
columns never collide with the input. No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preparation for language model training: cleaning, deduplication, search, mixing and tokenization.

Text operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, each returns one row per
input row, duplicates included, with all input columns plus its output columns. An output column overwrites any
input column of the same name. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

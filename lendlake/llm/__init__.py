"""Jobs that turn a raw text corpus into language-model training data.

Each module holds one operator with a general interface, plus a thin job `(spark, data_dir)` that applies
it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

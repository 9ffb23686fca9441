"""Text corpus preprocessing for language model training.

Operators take DataFrames with the columns `doc_id` and `text`. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

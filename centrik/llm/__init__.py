"""Jobs that prepare text for training language models: filters, search,
near-duplicate joins, tokenising, packing and archives.

Python workers receive this package's functions by value, so executors need
numpy and pyarrow but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

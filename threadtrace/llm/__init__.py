"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames, reads only its documented columns, and ignores all others regardless
of their names. Null text is treated as empty, and an empty input produces an empty result with the
usual schema. ``queries`` applies every operator to the tables in a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

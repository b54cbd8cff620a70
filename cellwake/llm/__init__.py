"""Text corpus preparation for LLM training: filtering, deduplication, decontamination, mixing and sharding.

Operators take a DataFrame and return its rows with result columns added. A result column overwrites any input column
of the same name; all other columns pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

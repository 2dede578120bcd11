"""Operators for preparing language-model training text at cluster scale.

Each module is one operator over DataFrames: language identification, toxicity
scoring, secret scanning, nearest-neighbour search, document fingerprints,
near-duplicate groups, repeated-passage removal, sequence packing, source
mixing and sharding. :mod:`zonecast.llm.queries` applies them to a folder of
tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code, so a cluster needs no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

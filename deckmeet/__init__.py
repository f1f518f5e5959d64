"""Matchup analytics for two-player card games on Apache Spark.

The library cleans a raw feed of match reports, counts deck and sub-deck matchups, and compares
those counts with the counts expected under random pairing. See README.md for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so its code ships with each task. Executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

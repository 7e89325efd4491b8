"""regsync: keep a publication catalog in step with a funder's registry, on Spark.

The library selects the catalog's reportable works, matches them against the
submission ledger on several identifiers, detects changed metadata and files,
builds nested JSON submissions, folds the registry's replies back into the
ledger and produces audit reports.  Every step is a DataFrame transformation;
nothing is collected to the driver.

Functions that run inside Spark tasks are shipped by value, so executors need
the third-party packages they use but not this one on their import path.
"""

import sys

from pyspark import cloudpickle

from regsync.config import SyncConfig

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SyncConfig"]

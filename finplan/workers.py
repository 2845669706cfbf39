"""Make the package's functions usable inside Python workers.

Grouped and mapped Pandas functions are pickled on the driver and run in
executor Python processes, which may not have this package installed.
Registering the package for pickling by value ships the code the functions
use along with them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    """Pickle this package's functions by value (idempotent)."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["finplan"])
        _done = True


def python_partitions(df) -> int:
    """Partitions for a Python-heavy stage, spread over every core.

    Adaptive execution merges small shuffle partitions by size, which would
    put all the Python work of a small input into one task, and an explicit
    repartition matching an existing shuffle is dropped.  Twice the available
    cores (or of the shuffle partitions, whichever is larger) gives an
    explicit, distinct count that Spark keeps.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return 2 * max(spark.sparkContext.defaultParallelism, shuffle)

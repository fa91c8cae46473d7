"""Console output of result tables, printed by the tasks that hold the rows.

Rows are printed where they live, partition by partition, so printing a large result never
gathers it on the driver. On a cluster the lines land in the executors' logs; in local mode
they reach the console.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame


def print_rows(df: DataFrame) -> None:
    """Print every row of ``df``, unordered."""

    # Defined inside so that it travels to the Python workers by value.
    def print_partition(rows) -> None:
        out = sys.stdout
        for row in rows:
            out.write(f"{tuple(row)}\n")
        out.flush()

    df.foreachPartition(print_partition)

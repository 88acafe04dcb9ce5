"""Standalone traffic report: busiest cells, the station preview and the hit count.

Run as ``python -m cellscope.plans.traffic_report DATA_DIR [MASTER]``.
The master comes from the argument, else the ``SPARK_MASTER`` environment
variable, else ``local[*]``; under ``spark-submit`` the submitted master wins.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import SparkSession

from cellscope.plans import jobs


def choose_master(argv: list[str]) -> str | None:
    """The master named as an argument or in SPARK_MASTER; None leaves it to spark-submit."""
    return argv[2] if len(argv) > 2 and argv[2] else os.environ.get("SPARK_MASTER")


def main(argv: list[str] | None = None) -> int:
    argv = argv if argv is not None else sys.argv
    if len(argv) < 2:
        print(__doc__)
        return 2
    data_dir = argv[1]
    builder = SparkSession.builder.appName("cellscope-traffic-report").config("spark.sql.session.timeZone", "UTC")
    if master := choose_master(argv):
        builder = builder.master(master)
    spark = builder.getOrCreate()
    try:
        jobs.station_preview(spark, data_dir).show(truncate=False)
        jobs.cell_traffic_top(spark, data_dir).show(truncate=False)
        jobs.gprs_event_count(spark, data_dir).show()
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

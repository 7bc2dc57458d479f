"""SparkSession setup for jobs run from the command line.

Library functions work in any session. They preserve its configuration and do not depend on its time zone.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, sketches fall back to sort-based aggregation beyond 128 groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 16
_unsorted_writers: Counter[SparkSession] = Counter()
_unsorted_writers_lock = Lock()


def build_session(app_name: str = "gridtide") -> SparkSession:
    """Get or create a session and apply any recommended settings that were not set at launch."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    launch_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not launch_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions used for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes can skip the per-task sort.

    Beyond the writer limit, Spark falls back to sorting the remaining rows. The setting is only available at session
    level, so it is unset when the last active context exits. A value set by the caller is left unchanged.
    """
    with _unsorted_writers_lock:
        if (
            owns_setting := _unsorted_writers[spark] > 0
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writers_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(OPEN_FILES_SETTING)

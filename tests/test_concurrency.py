import threading
import time

import pytest

from gridtide import filesystem
from gridtide.concurrency import run_concurrently
from gridtide.sinks.scratch import materialize, short_lived_tables


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(num_rows: int) -> int:
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(3)) == [
        5,
        3,
    ]
    assert run_concurrently(spark) == []


def test_exception_propagates_only_after_other_steps_complete(spark):
    completed_steps = []

    def run_slow_step() -> None:
        time.sleep(0.3)
        completed_steps.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed_steps == ["slow"]


def test_steps_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.scheduler.pool")
        ) == ["nightly"]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_step_scratch_tables_are_deleted_when_caller_context_exits(spark):
    with short_lived_tables(spark):
        [files] = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
        assert filesystem.exists(spark, files[0])
    assert not filesystem.exists(spark, files[0])

import threading

import pytest

from moodmill.concurrency import concurrently


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(n):
        barrier.wait()
        return spark.range(n).count()

    assert concurrently(spark, lambda: count_rows(3), lambda: count_rows(5)) == [3, 5]


def test_steps_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert concurrently(spark, lambda: sc.getLocalProperty("owner")) == ["nightly"]
    finally:
        sc.setLocalProperty("owner", None)


def test_exception_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]

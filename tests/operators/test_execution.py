from threading import Event, Thread

import pytest
from pyspark.sql.functions import col, sha1

from millrace.operators.execution import (
    MemoryReservations,
    cached,
    in_parallel,
    has_enough_splits,
    repartition_if_small,
    storage_memory,
    with_columns_once,
)
from tests.support import (
    Stop,
    count_jobs_started,
    get_physical_plan,
    count_shuffles,
    write_rows,
)


def test_expensive_column_is_not_inlined_into_downstream_filters(spark):
    df = with_columns_once(spark.range(10), digest=sha1(col("id").cast("string")))
    assert (
        get_physical_plan(df.filter("digest > '1' AND digest < 'c'")).count("sha1(")
        == 1
    )


def test_only_small_input_is_repartitioned(spark):
    assert (
        count_shuffles(repartition_if_small(spark.range(1000, numPartitions=1), "id"))
        == 1
    )
    assert count_shuffles(repartition_if_small(spark.range(10**13), "id")) == 0


def test_has_enough_splits_is_false_for_many_splits_of_one_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    df = session.read.parquet(
        write_rows(tmp_path / "one.parquet", "id int", ({"id": n} for n in range(5000)))
    )
    assert not has_enough_splits(df)
    assert not has_enough_splits(session.range(1000))
    assert count_jobs_started(session, lambda: has_enough_splits(df.distinct())) == 0


def test_has_enough_splits_is_false_when_filter_may_skew_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    for day in range(2 * session.sparkContext.defaultParallelism):
        write_rows(tmp_path / f"day={day}/rows.parquet", "id int", [{"id": day}])
    df = session.read.parquet(str(tmp_path))
    assert has_enough_splits(df)
    assert not has_enough_splits(df.filter("id = 1"))
    assert not has_enough_splits(df.filter("day = (SELECT max(id) FROM range(2))"))


def test_cached_unpersists_on_exception(spark):
    df = spark.range(10)
    with pytest.raises(Stop), cached(df):
        assert df.storageLevel.useMemory
        raise Stop
    assert not df.storageLevel.useMemory


def test_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert in_parallel(spark, lambda size: spark.range(size).count(), [30, 10, 20]) == [
        30,
        10,
        20,
    ]
    with pytest.raises(ZeroDivisionError):
        in_parallel(spark, lambda divisor: 1 / divisor, [1, 0])


def test_storage_memory_is_fraction_of_driver_heap_in_local_mode(spark):
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 4 < storage_memory(spark) < heap_bytes


def test_failed_job_releases_memory_reservation():
    reservations = MemoryReservations()
    acquired = Event()

    def run_next_job():
        with reservations.hold(8, limit=10):
            acquired.set()

    with pytest.raises(ValueError), reservations.hold(8, limit=10):
        raise ValueError
    Thread(target=run_next_job, daemon=True).start()
    assert acquired.wait(30)

"""Tests for failure recovery and late reports. Full-table results are compared with SQL elsewhere."""

from contextlib import contextmanager
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from panelcast.sources import tables
from panelcast.sources.scratch import small_table
from panelcast.streaming.job import ROCKSDB, STATE_STORE, submit_batch
from panelcast.streaming.sales import WeeklyTotals

MONDAY = date(2017, 10, 2)


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 2)


@contextmanager
def stopping_after_writing(job):
    """Fail the job after a micro-batch is written, but before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise ConnectionError("stopped")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        yield
    job.apply = original_apply


def make_reports(spark, *reports):
    """Build reports for one series from (id, day, sales). Higher IDs are issued later; null sales mark a withdrawal."""
    base_time = datetime(2018, 1, 1)
    rows = [
        (n, base_time + timedelta(minutes=n), day, 1, 1, sales, sales is None)
        for n, day, sales in reports
    ]
    return small_table(spark, rows, tables.SCHEMAS["demand_reports"])


def test_weekly_totals_apply_corrections_and_ignore_stale_reports(spark, tmp_path):
    job = WeeklyTotals(spark, str(tmp_path))
    tuesday = MONDAY + timedelta(1)
    next_week = MONDAY + timedelta(7)
    with stopping_after_writing(job):
        submit_batch(
            make_reports(spark, (1, MONDAY, 5), (2, tuesday, 7), (3, next_week, 1)),
            job,
            "first",
        )
    submit_batch(
        make_reports(spark, (8, MONDAY, 2), (9, next_week, None)), job, "corrections"
    )
    assert job.read().collect() == [(1, MONDAY, 2, 1, 9.0)]
    submit_batch(
        make_reports(spark, (1, MONDAY, 5), (4, next_week, 6)), job, "stragglers"
    )
    assert job.read().collect() == [(1, MONDAY, 2, 1, 9.0)]


def test_single_week_batch_prunes_partitions_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    job = WeeklyTotals(spark, str(tmp_path), partition_weeks=1)
    next_week = MONDAY + timedelta(7)
    submit_batch(
        make_reports(spark, (1, MONDAY, 5), (2, next_week, 1)), job, "two-weeks"
    )
    first_week_file, _ = sorted(tmp_path.glob("days/version=1/*/*.parquet"))
    # Corrupt the file so that the batch fails if this partition is read.
    first_week_file.write_bytes(b"unreadable")
    submit_batch(
        make_reports(spark, (3, next_week + timedelta(1), 2)), job, "second-week"
    )
    assert sorted(job.read().collect()) == [
        (1, MONDAY, 1, 1, 5.0),
        (1, next_week, 2, 1, 3.0),
    ]
    assert (
        ROCKSDB in (tmp_path / "checkpoint/offsets/0").read_text()
        and spark.conf.get(STATE_STORE) != ROCKSDB
    )

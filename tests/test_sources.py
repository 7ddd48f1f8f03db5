from datetime import date
from types import SimpleNamespace

import pytest
from panelcast.queries.ingest import BAD_LINES_SQL, ingest_input_files
from panelcast.sources import scratch
from tests.comparing import assert_same_rows, run_sql


def make_stub_session(master):
    """Return a stub SparkSession with no checkpoint directory configured."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def keyed(spark, *rows):
    return scratch.small_table(spark, rows, "key int, value string")


def test_scratch_paths_use_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert scratch.shared_folder(make_stub_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_stub_session("yarn"))


def test_ingest_writes_bad_records_to_quarantine(spark, odd_dir, tmp_path):
    ingest_input_files(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), run_sql(odd_dir, BAD_LINES_SQL)
    )

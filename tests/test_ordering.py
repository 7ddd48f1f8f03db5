import pandas as pd
from pyspark.sql.functions import spark_partition_id

from panelcast.operators import ordering
from panelcast.panel import SALES
from panelcast.queries.preparation import sample_rows, sort_panel
from tests.comparing import to_pandas


def test_output_is_globally_sorted_in_filename_order(
    spark, odd_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    count = sort_panel(spark, odd_dir, str(tmp_path)).count()
    files = sorted(tmp_path.glob("sorted/*.parquet"))
    assert len(files) > 1
    assert pd.concat(map(pd.read_parquet, files)).position.tolist() == list(
        range(1, count + 1)
    )


def test_global_row_number_spreads_duplicates_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(0, 9000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id) AS x"
    )
    numbered = ordering.add_global_row_number(skewed_df, ["x"], "n", first=0)
    numbered = to_pandas(numbered.withColumn("task", spark_partition_id()), "n")
    assert numbered.n.tolist() == list(range(9000))
    assert numbered.x.is_monotonic_increasing
    assert numbered.task.value_counts().max() < 9000 / 4


def test_global_row_number_handles_empty_input(spark):
    assert ordering.add_global_row_number(spark.range(0), ["id"], "n").count() == 0


def test_sample_has_exact_size_preserves_rows_and_is_uniform(spark, odd_dir, days):
    sample = to_pandas(sample_rows(spark, odd_dir), "draw")
    assert sample.draw.tolist() == list(range(1, 1001))
    assert len(sample.drop_duplicates(SALES.row_key).merge(days)) == 1000
    for sampled, population in (
        (sample.store, days.store),
        (sample.date.dt.year, days.date.dt.year),
    ):
        expected = 1000 * population.value_counts(normalize=True).sort_index()
        assert (
            sampled.value_counts().sort_index().sub(expected, fill_value=0).abs()
            <= 4 * expected**0.5 + 3
        ).all()


def test_sample_depends_on_seed_not_partitioning(spark):
    def collect_sample(n_partitions, seed, count=5):
        return ordering.draw_sample(
            spark.range(0, 100, numPartitions=n_partitions), ["id"], count, seed
        ).collect()

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(1, seed=2)
    )
    assert len(collect_sample(3, seed=1, count=500)) == 100

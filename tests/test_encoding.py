import pandas as pd
import pytest

from panelcast.operators import encoding
from panelcast.operators.encoding import Vocabulary
from panelcast.sources.scratch import small_table
from tests.comparing import to_pandas

SCHEMA = "row int, a int, b string"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.fit(
        small_table(spark, [(1, 10, "x.`1"), (2, 2, None), (3, 1, "y")], SCHEMA),
        ["a", "b"],
    )


@pytest.fixture(scope="module")
def later_rows(spark):
    return small_table(spark, [(1, 10, "x.`1"), (2, 2, None), (3, 5, "z")], SCHEMA)


def test_one_hot_columns_are_sorted_by_value_and_zero_for_unseen_values(
    vocabulary, later_rows
):
    (wide_df,) = vocabulary.encode_wide(later_rows)
    assert wide_df.columns == ["row", "a_1", "a_2", "a_10", "b_x.`1", "b_y"]
    assert sorted(wide_df.collect()) == [
        (1, 0, 0, 1, 1, 0),
        (2, 0, 1, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]


def test_loaded_vocabulary_encodes_above_broadcast_limit(
    spark, vocabulary, later_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(encoding, "MAX_BROADCAST_LEVELS", 2)
    vocabulary.save(str(tmp_path))
    loaded = Vocabulary.load(spark, str(tmp_path))
    assert [
        row.active for row in sorted(loaded.encode_sparse(later_rows).collect())
    ] == [[2, 3], [1], []]
    assert sorted(next(loaded.encode_wide(later_rows, 2)).collect()) == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 0, 0),
    ]


def test_high_cardinality_encoding_creates_one_column_per_level(spark):
    df = spark.range(12_000).selectExpr("id AS row", "id AS a")
    wide_dfs = list(Vocabulary.fit(df, ["a"]).encode_wide(df.where("row = 11999")))
    assert [name for wide_df in wide_dfs for name in wide_df.columns[1:]] == [
        f"a_{level}" for level in range(12_000)
    ]
    assert wide_dfs[-1].first() == (11_999, *[0] * 499, 1)

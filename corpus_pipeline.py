"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages except the last
preserve the schema of `documents`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from panelcast.llm.expressions import word_count
from panelcast.llm.language_id import filter_language_outliers
from panelcast.llm.mixing import assign_round_robin_weights, mix_sources
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.queries import DEFAULT_MIX, SOURCE_WEIGHTS, packing_layout
from panelcast.llm.sanitising import sanitise
from panelcast.llm.shingles import MinHash
from panelcast.llm.tables import materialise
from panelcast.session import get_session
from panelcast.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop documents that match no known language."""
    return filter_language_outliers(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the first of each cluster."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, then recompute `n_chars`."""
    return sanitise(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Copies keep the original document id."""
    return mix_sources(
        docs,
        word_count(col("text")),
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        DEFAULT_MIX,
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each document copy a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", remove_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the result")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()

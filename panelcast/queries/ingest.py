"""Ingestion jobs for the stores' raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import raw_lines
from panelcast.sources.scratch import new_scratch_path, store
from panelcast.sources.tables import read_table

_SPLIT_FIELDS_CTE = r"""split AS (
    SELECT *, list_transform(string_split(line, ','),
        lambda part: regexp_replace(trim(part, E' \t\r'), '(?s)^"(.*)"$', '\1')) AS fields
    FROM input_lines)"""
_IS_DATE = "(regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND year(try_cast({0} AS DATE)) > 0) IS TRUE"
_IS_NUMBER = (
    "(regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(try_cast({0} AS DOUBLE))) IS TRUE"
)
_IS_KEY = "regexp_full_match({0}, '[0-9]{{1,18}}')"

VALIDATED_LINES_CTES = rf"""{_SPLIT_FIELDS_CTE},
named AS (
    SELECT *, fields[1 + (kind = 'test')::INT] AS date, fields[2 + (kind = 'test')::INT] AS store,
           fields[3 + (kind = 'test')::INT] AS item, CASE WHEN kind = 'train' THEN fields[4] END AS sales,
           CASE WHEN kind = 'test' THEN fields[1] END AS id
    FROM split),
judged AS (
    SELECT *, CASE
        WHEN line_no = 1 OR line IS NULL OR trim(line, E' \t\r') = '' THEN 'skipped'
        WHEN kind NOT IN ('train', 'test') THEN 'bad_kind'
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN NOT {_IS_DATE.format("date")} THEN 'bad_date'
        WHEN NOT ({_IS_KEY.format("store")} AND {_IS_KEY.format("item")} AND {_IS_KEY.format("id")}) THEN 'bad_key'
        WHEN sales NOT IN ('', 'NA', 'NaN') AND NOT {_IS_NUMBER.format("sales")} THEN 'bad_sales'
        ELSE 'good' END AS outcome
    FROM named)"""


def ingest_input_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid lines from the history and horizon files into one typed table, and quarantine invalid lines."""
    work_dir = work_dir or new_scratch_path(spark, "ingest")
    lines_df = read_table(spark, data_dir, "input_lines")
    valid_df, _ = raw_lines.load_lines(
        lines_df, f"{work_dir}/rows", f"{work_dir}/quarantine"
    )
    return valid_df


LOADED_ROWS_SQL = f"""
WITH {VALIDATED_LINES_CTES}
SELECT line_id, try_cast(date AS DATE) AS date, try_cast(store AS BIGINT) AS store,
       try_cast(item AS BIGINT) AS item, try_cast(nullif(sales, 'NaN') AS DOUBLE) AS sales,
       kind AS train_or_test, try_cast(id AS BIGINT) AS id
FROM judged WHERE outcome = 'good'"""


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write invalid lines to quarantine with their rejection reason, so that stores can resubmit them."""
    parsed_df = raw_lines.parse_lines(read_table(spark, data_dir, "input_lines"))
    return store(
        raw_lines.select_invalid_lines(parsed_df),
        f"{work_dir or new_scratch_path(spark, 'ingest')}/quarantine",
    )


BAD_LINES_SQL = f"""
WITH {VALIDATED_LINES_CTES}
SELECT line_id, file_name, line_no, line, outcome AS reason FROM judged WHERE outcome NOT IN ('good', 'skipped')"""


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema, to find numeric or date columns that malformed values widen to string."""
    return raw_lines.infer_types(read_table(spark, data_dir, "input_lines"))


FILE_TYPES_SQL = f"""
WITH {_SPLIT_FIELDS_CTE},
cells AS (
    SELECT file_name, unnest([1, 2, 3, 4]) AS field_no, unnest(fields) AS v
    FROM split WHERE line_no <> 1 AND len(fields) = 4),
fits AS (
    SELECT *, v IN ('', 'NA', 'NaN') AS missing, regexp_full_match(v, '[+-]?[0-9]{{1,18}}') AS whole,
           {_IS_NUMBER.format("v")} AS number, {_IS_DATE.format("v")} AS dated
    FROM cells)
SELECT file_name, field_no, count(*) FILTER (missing) AS n_missing, count(*) FILTER (NOT missing) AS n_values,
       CASE WHEN bool_and(missing) THEN NULL WHEN bool_and(missing OR whole) THEN 'bigint'
            WHEN bool_and(missing OR number) THEN 'double' WHEN bool_and(missing OR dated) THEN 'date'
            ELSE 'string' END AS inferred,
       count(*) FILTER (NOT (missing OR number OR dated)) AS n_text
FROM fits GROUP BY file_name, field_no"""

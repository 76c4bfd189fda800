"""Financial statement files: index rows and the long (metric, period, value) unpivot.

A statement file is a metric-by-period matrix whose first line lists the
period-end dates, newest first, and whose columns differ from file to file.
Each file is therefore read on its own text, never through a shared CSV
header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.functions.cells import iso_date

STATEMENT_PATH = r"^fundamentals/([^/]+)/([^/]+)\.csv$"
STEM_SPLIT = r"^(.*)_([^_]*)$"
LINE_BREAK = r"\r?\n"


def statement_file_index(files: DataFrame) -> DataFrame:
    """One index row per landing named ``fundamentals/<TICKER>/<report>_<freq>.csv``.

    The stem is split at its last underscore; fiscal_date is the second cell
    of the first line when it is a valid date.  Values are not loaded.
    """
    path = F.col("file_path")
    stem = F.regexp_extract(path, STATEMENT_PATH, 2)
    indexed = path.rlike(STATEMENT_PATH) & stem.contains("_")
    first_line = F.try_element_at(F.split(F.col("content"), LINE_BREAK, 2), F.lit(1))
    second_cell = F.try_element_at(F.split(first_line, ",", -1), F.lit(2))
    return (files.where(indexed)
            .select("file_id",
                    F.regexp_extract(path, STATEMENT_PATH, 1).alias("ticker"),
                    F.regexp_extract(stem, STEM_SPLIT, 1).alias("report_type"),
                    F.regexp_extract(stem, STEM_SPLIT, 2).alias("freq"),
                    iso_date(F.trim(second_cell)).alias("fiscal_date"),
                    "file_path",
                    F.col("landed_at").alias("received_at")))


def statement_cells(index: DataFrame, files: DataFrame) -> DataFrame:
    """Every cell of the indexed files, with its line and column, beside the columns of ``index``.

    Each cell is paired with the period header of its own file.  Empty cells,
    and cells missing at the end of a short line, stay as NULL rows; numbers
    keep their source text.  The split and explode run per row inside the
    scan stage, with no shuffle beyond the join to the file contents.
    """
    own = index.columns
    df = index.join(files.select("file_id", "content"), "file_id")
    lines = F.split(F.col("content"), LINE_BREAK, -1)
    with_lines = df.select(*own, F.split(F.element_at(lines, 1), ",", -1).alias("header"),
                           F.posexplode(lines).alias("line_pos", "line"))
    body = (with_lines.where((F.col("line_pos") > 0) & (F.col("line") != ""))
            .select(*own, "line_pos", F.split("line", ",", -1).alias("cells"),
                    F.posexplode(F.slice(F.col("header"), 2, F.greatest(F.size("header") - 1, F.lit(0))))
                    .alias("period_pos", "period")))
    return body.select(
        *own, "line_pos", "period_pos",
        F.trim(F.element_at("cells", 1)).alias("metric"),
        iso_date(F.trim("period")).alias("period_date"),
        F.nullif(F.trim(F.try_element_at("cells", F.col("period_pos") + 2)), F.lit("")).alias("value"))


def statement_unpivot(kept_index: DataFrame, files: DataFrame) -> DataFrame:
    """Long statement rows of the kept files: one row per (metric, period) cell."""
    return statement_cells(kept_index, files).select(
        "ticker", "report_type", "metric", "period_date", "value", "freq",
        F.col("file_path").alias("source_file_path"), "received_at")


def _sql():
    from quantbeam.functions import sqltext as s
    index = f"""
statement_index AS (
  SELECT file_id, regexp_extract(file_path, '{STATEMENT_PATH}', 1) AS ticker,
         regexp_extract(regexp_extract(file_path, '{STATEMENT_PATH}', 2), '{STEM_SPLIT}', 1) AS report_type,
         regexp_extract(regexp_extract(file_path, '{STATEMENT_PATH}', 2), '{STEM_SPLIT}', 2) AS freq,
         {s.iso_date("trim(string_split(string_split_regex(content, '\\r?\\n')[1], ',')[2])")} AS fiscal_date,
         file_path, landed_at AS received_at
  FROM statement_files
  WHERE regexp_matches(file_path, '{STATEMENT_PATH}')
    AND contains(regexp_extract(file_path, '{STATEMENT_PATH}', 2), '_')
)"""
    kept = """
statement_kept AS (
  SELECT * FROM statement_index
  QUALIFY row_number() OVER (PARTITION BY ticker, report_type, freq, fiscal_date
                             ORDER BY received_at DESC, file_id DESC) = 1
)"""
    long = f"""
statement_lines AS (
  SELECT k.ticker, k.report_type, k.freq, k.file_path, k.received_at,
         string_split_regex(f.content, '\\r?\\n') AS lines
  FROM statement_kept k JOIN statement_files f ON f.file_id = k.file_id
),
statement_body AS (
  SELECT ticker, report_type, freq, file_path, received_at,
         string_split(lines[1], ',') AS header, string_split(lines[ln], ',') AS cells
  FROM (SELECT *, unnest(generate_series(2, len(lines))) AS ln FROM statement_lines)
  WHERE lines[ln] <> ''
),
statement_long AS (
  SELECT ticker, report_type, trim(cells[1]) AS metric,
         {s.iso_date('trim(header[pi])')} AS period_date,
         nullif(trim(cells[pi]), '') AS value, freq,
         file_path AS source_file_path, received_at
  FROM (SELECT *, unnest(generate_series(2, len(header))) AS pi FROM statement_body)
)"""
    return [index, kept, long]


# Reference SQL as CTEs: statement_index, statement_kept and statement_long.
STATEMENT_CTES = _sql()

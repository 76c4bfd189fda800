"""Company profile files: key/value CSV text with double-quote quoting.

Each landing's whole text is split into CSV records by one regular
expression, so that quoted values holding commas, doubled quotes and line
breaks stay in one record.  Parsing runs in the JVM, per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.functions.text import SPACE_RE2, strip_space

# One CSV field: a quoted field (doubled quotes inside) or an unquoted one.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,\r\n]*+)'
RECORD = r"(" + FIELD + r"(?:," + FIELD + r")*+)(?:\r?\n|$)"
PROFILE_NAME = r"(?:^|/)([^/]*)_profile_metadata\.csv$"

def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def profile_key_values(files: DataFrame) -> DataFrame:
    """Every key/value record of every landing with its line position."""
    records = F.regexp_extract_all(F.col("content"), F.lit(RECORD), 1)
    df = files.select("file_id", F.regexp_extract("file_path", PROFILE_NAME, 1).alias("ticker"),
                      F.col("landed_at").alias("received_at"),
                      F.posexplode(records).alias("line_no", "record"))
    first = F.regexp_extract("record", "^(" + FIELD + ")", 1)
    second = F.regexp_extract("record", "^" + FIELD + ",(" + FIELD + ")", 1)
    return (df.where(F.col("line_no") > 0)
            .select("file_id", F.nullif(F.col("ticker"), F.lit("")).alias("ticker"), "line_no",
                    strip_space(_unquote(first)).alias("metric"),
                    F.nullif(strip_space(_unquote(second)), F.lit("")).alias("value"),
                    "received_at")
            .where(F.col("metric") != ""))


def profile_csv_scan(files: DataFrame) -> DataFrame:
    """(ticker, metric, value) rows of each landing, trimmed, with no period date."""
    return profile_key_values(files).select("file_id", "ticker", "metric", "value",
                                            F.lit(None).cast("date").alias("period_date"), "received_at")


def _sql():
    field = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'
    space = SPACE_RE2

    def unq(x):
        return (f"(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
                f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)")

    def strip(x):
        return f"regexp_replace({x}, '^{space}+|{space}+$', '', 'g')"

    return f"""
profile_records AS (
  SELECT file_id, nullif(regexp_extract(file_path, '(?:^|/)([^/]*)_profile_metadata[.]csv$', 1), '') AS ticker,
         landed_at AS received_at,
         unnest(regexp_extract_all(content, '({field}(?:,{field})*)(?:\\r?\\n|$)', 1)) AS record,
         unnest(generate_series(0, len(regexp_extract_all(content, '({field}(?:,{field})*)(?:\\r?\\n|$)', 1)) - 1)) AS line_no
  FROM profile_files
),
profile_kv AS (
  SELECT file_id, ticker, line_no,
         {strip(unq(f"regexp_extract(record, '^({field})', 1)"))} AS metric,
         nullif({strip(unq(f"regexp_extract(record, '^{field},({field})', 1)"))}, '') AS value,
         received_at
  FROM profile_records WHERE line_no > 0
),
profile_scan AS (
  SELECT file_id, ticker, metric, value, CAST(NULL AS DATE) AS period_date, received_at
  FROM profile_kv WHERE metric <> ''
)"""


# Reference SQL as CTEs: profile_kv (with line positions) and profile_scan.
PROFILE_CTE = _sql()

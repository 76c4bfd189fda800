"""Ingestion audit: one row per landed price, statement or transcript file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.sources.prices import price_file_facts, price_file_hash
from quantbeam.sources.statements import statement_file_index
from quantbeam.sources.transcripts import transcript_name_parts

SUCCESS, FAILED = "SUCCESS", "FAILED"
AUDIT_COLUMNS = ("source", "file_id", "file_path", "ticker", "market_date", "file_hash", "status",
                 "error_message", "received_at")


def _price_error() -> Column:
    """Why a price landing does not load whole, from its facts; NULL when it does or has no lines."""
    return (F.when(F.col("n_lines") == 0, F.lit(None).cast("string"))
            .when(F.col("market_date").isNull(), F.lit("file name has no valid price_YYYY-MM-DD date"))
            .when(F.col("bad_cells") > 0,
                  F.concat(F.lit("unreadable numeric cells: "), F.col("bad_cells").cast("string"))))


def price_audit(files: DataFrame, lines: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """A price landing succeeds when it loads whole, or when it has no lines."""
    if facts is None:
        facts = price_file_facts(files, lines)
    error = _price_error()
    return (facts.join(price_file_hash(files, lines), "file_id")
            .select(F.lit("price").alias("source"), "file_id", "file_path",
                    F.when(F.col("n_lines") == 0, F.lit("UNKNOWN")).otherwise(F.col("first_ticker")).alias("ticker"),
                    "market_date", "file_hash",
                    F.when(error.isNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
                    error.alias("error_message"),
                    F.col("landed_at").alias("received_at")))


def statement_audit(files: DataFrame) -> DataFrame:
    """A statement landing succeeds when its name can be indexed."""
    index = statement_file_index(files).select("file_id", "fiscal_date", F.lit(True).alias("__indexed"))
    folder = F.nullif(F.regexp_extract("file_path", r"^fundamentals/([^/]+)/", 1), F.lit(""))
    error = F.when(F.col("__indexed").isNull(),
                   F.lit("not a fundamentals/<TICKER>/<report>_<freq>.csv file"))
    return (files.join(index, "file_id", "left")
            .select(F.lit("fundamental").alias("source"), "file_id", "file_path", folder.alias("ticker"),
                    F.col("fiscal_date").alias("market_date"), F.md5(F.col("content")).alias("file_hash"),
                    F.when(error.isNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
                    error.alias("error_message"), F.col("landed_at").alias("received_at")))


def transcript_audit(docs: DataFrame) -> DataFrame:
    """A transcript landing succeeds when its name gives a ticker and a date."""
    parts = transcript_name_parts(docs)
    error = F.when(F.col("event_date").isNull(),
                   F.lit("not a transcripts/<TICKER>_<yyyy-MM-dd>.pdf file"))
    return (docs.join(parts, "file_id")
            .select(F.lit("transcript").alias("source"), "file_id", "file_path", "ticker",
                    F.col("event_date").alias("market_date"), F.md5(F.col("content")).alias("file_hash"),
                    F.when(error.isNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
                    error.alias("error_message"), F.col("landed_at").alias("received_at")))


def ingest_audit(price_files: DataFrame, price_lines: DataFrame, statement_files: DataFrame,
                 transcript_docs: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Audit rows of all three feeds, one per landing."""
    return (price_audit(price_files, price_lines, facts)
            .unionByName(statement_audit(statement_files))
            .unionByName(transcript_audit(transcript_docs)))


def landing_states(price_files: DataFrame, price_lines: DataFrame, statement_files: DataFrame,
                   transcript_docs: DataFrame) -> DataFrame:
    """(source, file_path, file_id, status, received_at) of every landing, without the cost of hashing the files."""
    columns = ["source", "file_path", "file_id", "status", "received_at"]
    prices = price_file_facts(price_files, price_lines).select(
        F.lit("price").alias("source"), "file_path", "file_id",
        F.when(_price_error().isNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"), F.col("landed_at").alias("received_at"))
    return prices.unionByName(statement_audit(statement_files).select(columns)).unionByName(
        transcript_audit(transcript_docs).select(columns))


def ingestion_reconciliation(messages: DataFrame, landings: DataFrame) -> DataFrame:
    """One row per file that landed or was announced, with what is wrong about it.

    ``messages`` has source, file_path, status and created_at, ``landings`` is the
    result of :func:`landing_states`.  The messages of a landing are those created
    at or after its arrival; only the latest landing counts.  Both sides are
    stacked and aggregated once, so a path with many messages stays one small row per task.
    """
    told = messages.select("source", "file_path", F.col("created_at").alias("created"),
                           F.when(F.col("status") == "DONE", F.col("created_at")).alias("done"))
    landed = landings.select("source", "file_path", F.struct("received_at", "file_id", "status").alias("landing"))
    files = told.withColumn("told", F.lit(1)).unionByName(landed, allowMissingColumns=True).groupBy("source", "file_path").agg(
        F.count("landing").alias("landings"), F.count_if(F.col("landing.status") == FAILED).alias("failed_landings"),
        F.count("told").alias("messages"), F.count("done").alias("done_messages"),
        F.max("landing").alias("latest"), F.max("created").alias("created"), F.max("done").alias("done"))
    since = lambda column: F.coalesce(F.col(column) >= F.col("latest.received_at"), F.lit(False))
    finding = (F.when(F.col("source").isNull() | F.col("file_path").isNull(), "BAD_MESSAGE")
               .when(F.col("landings") == 0, "NOT_LANDED").when(F.col("latest.status") == FAILED, "LOAD_FAILED")
               .when(~since("created"), "NOT_ANNOUNCED").when(~since("done"), "NOT_DONE").otherwise("OK"))
    return files.select("source", "file_path", "landings", "failed_landings", "messages", "done_messages", finding.alias("finding"))


def _sql():
    from quantbeam.sources.prices import HEADER_COLUMNS
    cases = " ".join(f"WHEN '{h}' THEN coalesce(l.{c}, '')" for h, c in HEADER_COLUMNS.items())
    return f"""
price_hash AS (
  SELECT f.file_id,
         md5(f.header || chr(10) || coalesce(string_agg(
             array_to_string(list_transform(string_split(f.header, ','), lambda h: CASE h {cases} ELSE '' END), ',')
             || chr(10), '' ORDER BY l.line_no, l.line_id), '')) AS file_hash
  FROM price_files f LEFT JOIN price_lines l ON l.file_id = f.file_id
  GROUP BY f.file_id, f.header
),
ingest_audit AS (
  SELECT 'price' AS source, f.file_id, f.file_path,
         CASE WHEN f.n_lines = 0 THEN 'UNKNOWN' ELSE f.first_ticker END AS ticker, f.market_date, h.file_hash,
         CASE WHEN f.n_lines = 0 OR (f.market_date IS NOT NULL AND f.bad_cells = 0) THEN 'SUCCESS' ELSE 'FAILED' END
           AS status,
         CASE WHEN f.n_lines = 0 THEN NULL
              WHEN f.market_date IS NULL THEN 'file name has no valid price_YYYY-MM-DD date'
              WHEN f.bad_cells > 0 THEN 'unreadable numeric cells: ' || CAST(f.bad_cells AS VARCHAR) END
           AS error_message,
         f.landed_at AS received_at
  FROM price_file_facts f JOIN price_hash h ON h.file_id = f.file_id
  UNION ALL
  SELECT 'fundamental', s.file_id, s.file_path,
         nullif(regexp_extract(s.file_path, '^fundamentals/([^/]+)/', 1), ''), i.fiscal_date, md5(s.content),
         CASE WHEN i.file_id IS NULL THEN 'FAILED' ELSE 'SUCCESS' END,
         CASE WHEN i.file_id IS NULL THEN 'not a fundamentals/<TICKER>/<report>_<freq>.csv file' END, s.landed_at
  FROM statement_files s LEFT JOIN statement_index i ON i.file_id = s.file_id
  UNION ALL
  SELECT 'transcript', file_id, file_path, ticker, event_date, md5(content),
         CASE WHEN event_date IS NULL THEN 'FAILED' ELSE 'SUCCESS' END,
         CASE WHEN event_date IS NULL THEN 'not a transcripts/<TICKER>_<yyyy-MM-dd>.pdf file' END, landed_at
  FROM transcript_names
)"""


# Reference SQL (over the price, statement and transcript CTEs).
AUDIT_CTE = _sql()

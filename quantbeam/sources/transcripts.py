"""Earnings-call transcript files: index rows and text extraction.

A transcript landing holds document bytes.  The stand-in document format is
UTF-8 text with pages separated by form feeds; other formats plug in through
the ``extractor`` parameter of :func:`transcript_text_extract`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantbeam.functions.cells import iso_date
from quantbeam.functions.text import strip_space

TRANSCRIPT_PATH = r"^transcripts/([^/]+)\.pdf$"
STEM_SPLIT = r"^(.*)_([^_]*)$"
PAGE_BREAK = "\f"


def _name_parts(path):
    stem = F.regexp_extract(path, TRANSCRIPT_PATH, 1)
    named = path.rlike(TRANSCRIPT_PATH) & stem.contains("_")
    ticker = F.when(named, F.regexp_extract(stem, STEM_SPLIT, 1))
    date = F.when(named, iso_date(F.regexp_extract(stem, STEM_SPLIT, 2)))
    return ticker, date


def transcript_file_index(docs: DataFrame) -> DataFrame:
    """One index row per landing named ``transcripts/<TICKER>_<yyyy-MM-dd>.pdf``,
    with the lower-case hex MD5 of its bytes."""
    ticker, date = _name_parts(F.col("file_path"))
    return (docs.select("file_id", ticker.alias("ticker"), date.alias("event_date"),
                        F.col("file_path").alias("pdf_path"), F.md5("content").alias("text_hash"),
                        F.col("landed_at").alias("received_at"))
            .where(F.col("event_date").isNotNull()))


def transcript_name_parts(docs: DataFrame) -> DataFrame:
    """Ticker and call date as read from each landing's name (NULL when absent)."""
    ticker, date = _name_parts(F.col("file_path"))
    return docs.select("file_id", ticker.alias("ticker"), date.alias("event_date"))


EXTRACT_SCHEMA = T.StructType([T.StructField("text", T.StringType()), T.StructField("error", T.StringType())])


def transcript_text_extract(kept: DataFrame, docs: DataFrame,
                            extractor: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """Text of every kept transcript: non-empty pages, stripped, joined by a line feed.

    A file that is empty, not valid UTF-8 or without text yields NULL text
    and an error message, and never stops the job.  The default extractor
    runs in the JVM; a Python ``extractor`` (bytes -> list of page texts) runs
    in Arrow batches through ``mapInPandas``.
    """
    df = kept.select("file_id", "ticker", F.col("event_date").alias("date")).join(
        docs.select("file_id", "content"), "file_id")
    if extractor is not None:
        return _extract_with(df, extractor)
    raw = F.col("content").cast("string")
    valid = F.expr("is_valid_utf8(cast(content as string))")
    pages = F.filter(F.transform(F.split(raw, PAGE_BREAK, -1), lambda p: strip_space(p)), lambda p: p != "")
    with_pages = df.select("ticker", "date", "content", valid.alias("__valid"),
                           F.when(valid, pages).alias("__pages"))
    error = (F.when(F.length("content") == 0, F.lit("empty file"))
             .when(~F.col("__valid"), F.lit("content is not valid UTF-8"))
             .when(F.size("__pages") == 0, F.lit("no text")))
    return with_pages.select("ticker", "date",
                             F.when(error.isNull(), F.array_join("__pages", "\n")).alias("text"),
                             error.alias("error"))


def _extract_with(df: DataFrame, extractor) -> DataFrame:
    import pandas as pd

    def run(batches):
        for pdf in batches:
            texts, errors = [], []
            for content in pdf["content"]:
                try:
                    pages = [p.strip() for p in extractor(bytes(content))]
                    pages = [p for p in pages if p]
                    texts.append("\n".join(pages) if pages else None)
                    errors.append(None if pages else "no text")
                except Exception as e:  # a bad file is recorded, not fatal
                    texts.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"ticker": pdf["ticker"], "date": pdf["date"], "text": texts, "error": errors})

    schema = "ticker string, date date, text string, error string"
    return df.select("ticker", "date", "content").mapInPandas(run, schema)


def _sql():
    from quantbeam.functions import sqltext as s
    from quantbeam.functions.text import SPACE_RE2
    stem = f"regexp_extract(file_path, '{TRANSCRIPT_PATH}', 1)"
    named = f"(regexp_matches(file_path, '{TRANSCRIPT_PATH}') AND contains({stem}, '_'))"
    index = f"""
transcript_names AS (
  SELECT file_id, file_path, landed_at, content,
         CASE WHEN {named} THEN regexp_extract({stem}, '{STEM_SPLIT}', 1) END AS ticker,
         CASE WHEN {named} THEN {s.iso_date(f"regexp_extract({stem}, '{STEM_SPLIT}', 2)")} END AS event_date
  FROM transcript_docs
),
transcript_index AS (
  SELECT file_id, ticker, event_date, file_path AS pdf_path, md5(content) AS text_hash, landed_at AS received_at
  FROM transcript_names WHERE event_date IS NOT NULL
),
transcript_kept AS (
  SELECT * FROM transcript_index
  QUALIFY row_number() OVER (PARTITION BY ticker, event_date ORDER BY received_at DESC, file_id DESC) = 1
)"""
    text = f"""
transcript_decoded AS (
  SELECT k.ticker, k.event_date AS date, octet_length(d.content) AS n_bytes, try(decode(d.content)) AS raw
  FROM transcript_kept k JOIN transcript_docs d ON d.file_id = k.file_id
),
transcript_pages AS (
  SELECT ticker, date, n_bytes, raw,
         list_filter(list_transform(string_split(raw, chr(12)),
                                    lambda p: regexp_replace(p, '^{SPACE_RE2}+|{SPACE_RE2}+$', '', 'g')),
                     lambda p: p <> '') AS pages
  FROM transcript_decoded
),
transcript_text AS (
  SELECT ticker, date,
         CASE WHEN n_bytes > 0 AND raw IS NOT NULL AND len(pages) > 0 THEN array_to_string(pages, chr(10)) END AS text,
         CASE WHEN n_bytes = 0 THEN 'empty file' WHEN raw IS NULL THEN 'content is not valid UTF-8'
              WHEN len(pages) = 0 THEN 'no text' END AS error
  FROM transcript_pages
)"""
    return [index, text]


# Reference SQL as CTEs: transcript_index, transcript_kept and transcript_text.
TRANSCRIPT_CTES = _sql()

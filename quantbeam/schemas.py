"""Declared schemas of the landing tables and the cleaned datasets.

Nothing is inferred: every read passes one of these.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)

PRICE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("header", T.StringType()),
])

PRICE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("adj_close", T.StringType()),
    T.StructField("volume", T.StringType()),
])

TEXT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

BINARY_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

QUEUE_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("msg_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("consumed_at", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])

TICKER_LIST_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("tickers", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
])

LANDING = {
    "price_files": PRICE_FILES,
    "price_lines": PRICE_LINES,
    "statement_files": TEXT_FILES,
    "profile_files": TEXT_FILES,
    "transcript_docs": BINARY_FILES,
    "queue_messages": QUEUE_MESSAGES,
    "ticker_list_rows": TICKER_LIST_ROWS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

RAW_PRICE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("adj_close", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

CLEAN_PRICE = T.StructType([f for f in RAW_PRICE.fields if f.name not in ("line_id", "file_id")])

STATEMENT_INDEX = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("freq", T.StringType()),
    T.StructField("fiscal_date", T.DateType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TRANSCRIPT_INDEX = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("pdf_path", T.StringType()),
    T.StructField("text_hash", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FUNDAMENTALS_LONG = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("period_date", T.DateType()),
    T.StructField("value", T.StringType()),
    T.StructField("freq", T.StringType()),
    T.StructField("source_file_path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

AUDIT = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("market_date", T.DateType()),
    T.StructField("file_hash", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TRANSCRIPT_TEXT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("text", T.StringType()),
])

SENTIMENT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("sentiment_polarity", T.DoubleType()),
    T.StructField("sentiment_subjectivity", T.DoubleType()),
])

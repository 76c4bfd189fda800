"""Ingest landing files as a stream.

Arrivals are Parquet files of landing rows dropped into one folder per feed
(``<arrivals>/price_files``, ``statement_files``, ``transcript_docs``) in
landing order.  Each feed is a file-source stream; every micro-batch is
routed by path and written with ``foreachBatch``.  A batch's output goes to
a folder named after its batch id and is overwritten on replay, so a restart
from the checkpoint neither loses nor repeats rows.  Price lines come from a
store by arrival day, of which a batch reads the days of its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantbeam import schemas
from quantbeam.sources.audit import price_audit, statement_audit, transcript_audit
from quantbeam.sources.lines import lines_of
from quantbeam.sources.prices import price_file_facts, price_file_ingest
from quantbeam.sources.statements import statement_file_index
from quantbeam.sources.transcripts import transcript_file_index

FEEDS = {
    "price_files": (schemas.PRICE_FILES,
                    F.col("file_path").startswith("prices/") & F.col("file_path").endswith(".csv")),
    "statement_files": (schemas.TEXT_FILES,
                        F.col("file_path").rlike(r"^fundamentals/[^/]+/") & F.col("file_path").endswith(".csv")),
    "transcript_docs": (schemas.BINARY_FILES,
                        F.col("file_path").startswith("transcripts/") & F.col("file_path").endswith(".pdf")),
}


def _batch_path(base: str, feed: str, batch_id: int) -> str:
    return f"{base}/run_id={feed}-{batch_id:010d}"


def _write_batch(df: DataFrame, base: str, feed: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(base, feed, batch_id))


def feed_stream(spark: SparkSession, arrivals: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    schema, route = FEEDS[feed]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{arrivals}/{feed}").where(route)


def stream_file_ingest(spark: SparkSession, arrivals: str, line_store: str, lake, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch up on every arrival of the three feeds (``availableNow``) and
    return the audit rows of all landings processed so far.

    Raw price rows, statement and transcript index rows and audit rows land
    in ``lake`` exactly as the batch backfill writes them.  ``line_store`` is the
    folder written by ``sources.lines.write_line_store``.
    """
    def prices(batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        lines = lines_of(files, line_store)
        facts = price_file_facts(files, lines).persist()
        _write_batch(price_file_ingest(files, lines, facts), lake.raw("price"), "price", batch_id)
        _write_batch(price_audit(files, lines, facts), lake.raw("audit"), "price", batch_id)
        facts.unpersist()
        files.unpersist()

    def statements(batch: DataFrame, batch_id: int) -> None:
        # File contents are read again for the audit rather than held in memory.
        _write_batch(statement_file_index(batch), lake.raw("statement_index"), "fundamental", batch_id)
        _write_batch(statement_audit(batch), lake.raw("audit"), "fundamental", batch_id)

    def transcripts(batch: DataFrame, batch_id: int) -> None:
        _write_batch(transcript_file_index(batch), lake.raw("transcript_index"), "transcript", batch_id)
        _write_batch(transcript_audit(batch), lake.raw("audit"), "transcript", batch_id)

    handlers = {"price_files": prices, "statement_files": statements, "transcript_docs": transcripts}
    for feed, handler in handlers.items():
        query = (feed_stream(spark, arrivals, feed, max_files_per_trigger).writeStream
                 .foreachBatch(handler)
                 .option("checkpointLocation", f"{checkpoint}/{feed}")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    from quantbeam.plans.refresh import read_raw
    return read_raw(spark, lake, "audit")

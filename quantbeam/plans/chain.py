"""The layer chain from landing tables to the published facts, as lazy DataFrames.

Each function only composes operators; nothing runs until the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.operators import returns
from quantbeam.operators.dedup import price_dedup_latest
from quantbeam.operators.returns import daily_returns, dealt_by_ticker
from quantbeam.sources.prices import price_file_facts, price_file_ingest
from quantbeam.sources.tables import Landing


def lines_by_file(landing: Landing) -> DataFrame:
    """The price lines, dealt by file once they fill every core, so that a join by file sorts a bounded number in a task.

    Fewer lines are left where they are: their files are few enough to be sent to them.
    """
    spark, size = landing.spark, landing.price_lines.count()
    tasks = -(-size // returns.TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        return landing.price_lines
    # With fewer partitions than a join makes by itself, the lines would be moved twice.
    return landing.price_lines.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "file_id")


def raw_prices(landing: Landing) -> DataFrame:
    facts = price_file_facts(landing.price_files, landing.price_lines)
    return price_file_ingest(landing.price_files, lines_by_file(landing), facts)


def clean_prices(landing: Landing) -> DataFrame:
    return price_dedup_latest(dealt_by_ticker(raw_prices(landing), landing.price_lines.count(), "ticker", "date"))


def price_fact(landing: Landing) -> DataFrame:
    return daily_returns(dealt_by_ticker(clean_prices(landing), landing.price_lines.count()))


def statement_index(landing: Landing) -> DataFrame:
    from quantbeam.sources.statements import statement_file_index
    return statement_file_index(landing.statement_files)


def statement_kept(landing: Landing) -> DataFrame:
    from quantbeam.operators.dedup import statement_index_dedup
    return statement_index_dedup(statement_index(landing))


def statement_long(landing: Landing) -> DataFrame:
    from quantbeam.sources.statements import statement_unpivot
    return statement_unpivot(statement_kept(landing), landing.statement_files)


def fundamentals_fact(landing: Landing) -> DataFrame:
    from quantbeam.operators.fundamentals import fundamentals_pivot
    return fundamentals_pivot(statement_long(landing))


def profile_kv(landing: Landing) -> DataFrame:
    from quantbeam.sources.profiles import profile_key_values
    return profile_key_values(landing.profile_files)


def profiles(landing: Landing) -> DataFrame:
    from quantbeam.operators.dimensions import profile_pivot
    return profile_pivot(profile_kv(landing))


def dimension_tickers(landing: Landing) -> DataFrame:
    """Tickers with statement rows, or the raw ticker list when there are none.

    Whether there are any is part of the query, which shares their computation.
    """
    from quantbeam.operators.tickers import ticker_list
    reported = statement_long(landing).select("ticker").distinct()
    listed = ticker_list(landing.ticker_list_rows).select(F.col("tickers").alias("ticker"))
    return reported.union(listed.where(~reported.exists()))


def ticker_dim(landing: Landing) -> DataFrame:
    from quantbeam.operators.dimensions import dim_ticker
    return dim_ticker(dimension_tickers(landing), landing.profile_files, profiles(landing))


def transcript_index(landing: Landing) -> DataFrame:
    from quantbeam.sources.transcripts import transcript_file_index
    return transcript_file_index(landing.transcript_docs)


def transcript_kept(landing: Landing) -> DataFrame:
    from quantbeam.operators.dedup import transcript_index_dedup
    return transcript_index_dedup(transcript_index(landing))


def transcript_texts(landing: Landing) -> DataFrame:
    from quantbeam.sources.transcripts import transcript_text_extract
    return transcript_text_extract(transcript_kept(landing), landing.transcript_docs)


def sentiment(landing: Landing) -> DataFrame:
    from quantbeam.operators.sentiment import transcript_sentiment
    return transcript_sentiment(transcript_texts(landing), landing.sentiment_lexicon)


def landing_scores(landing: Landing) -> DataFrame:
    """(file_id, sentiment_polarity) of every transcript landing, replaced ones included."""
    from quantbeam.operators.sentiment import transcript_sentiment
    from quantbeam.sources.transcripts import transcript_text_extract
    # Scores are made per ticker and date; the file id in the ticker's place keeps the landings of a call apart.
    index = transcript_index(landing).withColumn("ticker", F.col("file_id").cast("string"))
    scores = transcript_sentiment(transcript_text_extract(index, landing.transcript_docs), landing.sentiment_lexicon)
    return scores.select(F.col("ticker").cast("long").alias("file_id"), "sentiment_polarity")


def earnings_events(landing: Landing) -> DataFrame:
    from quantbeam.operators.sentiment import earnings_event_returns
    return earnings_event_returns(sentiment(landing), price_fact(landing))


def sector_stats(landing: Landing) -> DataFrame:
    from quantbeam.operators.sectors import sector_quarterly_stats
    return sector_quarterly_stats(price_fact(landing), ticker_dim(landing))


def rotation(landing: Landing) -> DataFrame:
    from quantbeam.operators.sectors import sector_rotation
    return sector_rotation(sector_stats(landing))

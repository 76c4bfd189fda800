"""Lexicon sentiment of call transcripts and its relation to price reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.functions.numeric import round_half_up
from quantbeam.functions.text import TOKEN, is_blank

POSITIVE, NEGATIVE, NEUTRAL = "POSITIVE", "NEGATIVE", "NEUTRAL"


def transcript_sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean lexicon polarity and subjectivity over the matched word tokens of
    each transcript (0.0 with no match, NULL for blank text).

    Tokens are exploded next to the text and matched against the lexicon by a
    broadcast join (the lexicon is a fixed, small table); non-matching tokens
    are kept as NULLs so every call survives, and the per-call means are
    partial aggregates, so only one small row per call and partition is
    shuffled.  No row is dropped.
    """
    blank = is_blank(F.col("text"))
    per_call = texts.select("ticker", F.col("date").alias("event_date"), blank.alias("__blank"),
                            F.when(~blank, F.regexp_extract_all("text", F.lit(TOKEN), 0)).alias("__tokens"))
    base = per_call.select("ticker", "event_date", "__blank", F.explode_outer("__tokens").alias("__token")
                           ).withColumn("__token", F.lower("__token"))
    lex = F.broadcast(lexicon.select(F.col("word").alias("__token"), "polarity", "subjectivity"))
    scored = base.join(lex, "__token", "left")
    agg = scored.groupBy("ticker", "event_date", "__blank").agg(
        F.avg("polarity").alias("p"), F.avg("subjectivity").alias("s"))
    return agg.select("ticker", "event_date",
                      F.when(~F.col("__blank"), F.coalesce("p", F.lit(0.0))).alias("sentiment_polarity"),
                      F.when(~F.col("__blank"), F.coalesce("s", F.lit(0.0))).alias("sentiment_subjectivity"))


def earnings_event_returns(sentiment: DataFrame, fact: DataFrame) -> DataFrame:
    """Each scored call left-joined to the price fact row of its ticker and date."""
    prices = fact.select("ticker", F.col("date").alias("event_date"), F.col("close").alias("close_on_event"),
                         "next_1d_return", "next_5d_return")
    return sentiment.join(prices, ["ticker", "event_date"], "left").select(
        "ticker", "event_date", "sentiment_polarity", "sentiment_subjectivity",
        "close_on_event", "next_1d_return", "next_5d_return")


def sentiment_bucket(polarity, threshold: float = 0.2):
    return (F.when(polarity > threshold, POSITIVE).when(polarity < -threshold, NEGATIVE).otherwise(NEUTRAL))


def sentiment_binned_returns(events: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Forward-return statistics per sentiment bucket (NULL polarity dropped)."""
    rows = events.where(F.col("sentiment_polarity").isNotNull())
    return (rows.groupBy(sentiment_bucket(F.col("sentiment_polarity"), threshold).alias("sentiment_bucket"))
            .agg(F.count(F.lit(1)).alias("transcript_count"),
                 round_half_up(F.avg("next_1d_return"), 6).alias("avg_1d_return"),
                 round_half_up(F.avg("next_5d_return"), 6).alias("avg_5d_return"),
                 round_half_up(F.stddev_samp("next_1d_return"), 6).alias("std_1d_return"),
                 round_half_up(F.avg("sentiment_subjectivity"), 4).alias("avg_subjectivity")))


def _pearson(x, y):
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    vx, vy, cxy = F.var_pop(xs), F.var_pop(ys), F.covar_pop(xs, ys)
    n = F.count(F.when(both, F.lit(1)))
    corr = F.when((n >= 2) & (vx > 0) & (vy > 0), cxy / F.sqrt(vx * vy))
    return n, corr


def sentiment_return_correlation(events: DataFrame) -> DataFrame:
    """Pearson correlation of polarity with the 1- and 5-day forward returns.

    One global aggregate of moment sums (partial per partition) and two output
    rows; a constant side gives NULL instead of failing.
    """
    p = F.col("sentiment_polarity")
    n1, c1 = _pearson(p, F.col("next_1d_return"))
    n5, c5 = _pearson(p, F.col("next_5d_return"))
    agg = events.agg(n1.alias("n1"), c1.alias("c1"), n5.alias("n5"), c5.alias("c5"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("1d").alias("horizon"), F.col("n1").cast("bigint").alias("n_pairs"),
                 F.col("c1").alias("correlation")),
        F.struct(F.lit("5d").alias("horizon"), F.col("n5").cast("bigint").alias("n_pairs"),
                 F.col("c5").alias("correlation")))))


def sentiment_cte(source: str = "transcript_text") -> str:
    """Reference SQL of the sentiment scores over a (ticker, date, text) relation."""
    return _sql(source)[0]


def _sql(source: str = "transcript_text"):
    from quantbeam.functions.sqltext import round_half_up as r
    from quantbeam.functions.text import SPACE_RE2
    blank = f"(text IS NULL OR regexp_replace(text, '^{SPACE_RE2}+|{SPACE_RE2}+$', '', 'g') = '')"
    sentiment = f"""
sentiment_tokens AS (
  SELECT ticker, date AS event_date, {blank} AS blank,
         lower(unnest(CASE WHEN NOT {blank} THEN regexp_extract_all(text, '[\\p{{L}}'']+') END)) AS token
  FROM {source}
),
sentiment_calls AS (
  SELECT ticker, date AS event_date, {blank} AS blank FROM {source}
),
sentiment_hits AS (
  SELECT t.ticker, t.event_date, avg(x.polarity) AS p, avg(x.subjectivity) AS s
  FROM sentiment_tokens t JOIN sentiment_lexicon x ON x.word = t.token
  GROUP BY t.ticker, t.event_date
),
transcript_sentiment AS (
  SELECT c.ticker, c.event_date,
         CASE WHEN NOT c.blank THEN coalesce(h.p, 0.0) END AS sentiment_polarity,
         CASE WHEN NOT c.blank THEN coalesce(h.s, 0.0) END AS sentiment_subjectivity
  FROM sentiment_calls c LEFT JOIN sentiment_hits h ON h.ticker = c.ticker AND h.event_date = c.event_date
)"""
    events = """
earnings_event_returns AS (
  SELECT s.ticker, s.event_date, s.sentiment_polarity, s.sentiment_subjectivity,
         p.close AS close_on_event, p.next_1d_return, p.next_5d_return
  FROM transcript_sentiment s LEFT JOIN daily_returns p ON p.ticker = s.ticker AND p.date = s.event_date
)"""
    buckets = f"""
sentiment_binned_returns AS (
  SELECT CASE WHEN sentiment_polarity > 0.2 THEN 'POSITIVE' WHEN sentiment_polarity < -0.2 THEN 'NEGATIVE'
              ELSE 'NEUTRAL' END AS sentiment_bucket,
         count(*) AS transcript_count,
         {r('avg(next_1d_return)', 6)} AS avg_1d_return,
         {r('avg(next_5d_return)', 6)} AS avg_5d_return,
         {r('stddev_samp(next_1d_return)', 6)} AS std_1d_return,
         {r('avg(sentiment_subjectivity)', 4)} AS avg_subjectivity
  FROM earnings_event_returns WHERE sentiment_polarity IS NOT NULL
  GROUP BY 1
)"""
    corr = """
sentiment_return_correlation AS (
  SELECT '1d' AS horizon, count(*) AS n_pairs,
         CASE WHEN count(*) >= 2 AND var_pop(sentiment_polarity) > 0 AND var_pop(next_1d_return) > 0
              THEN covar_pop(sentiment_polarity, next_1d_return)
                   / sqrt(var_pop(sentiment_polarity) * var_pop(next_1d_return)) END AS correlation
  FROM earnings_event_returns WHERE sentiment_polarity IS NOT NULL AND next_1d_return IS NOT NULL
  UNION ALL
  SELECT '5d', count(*),
         CASE WHEN count(*) >= 2 AND var_pop(sentiment_polarity) > 0 AND var_pop(next_5d_return) > 0
              THEN covar_pop(sentiment_polarity, next_5d_return)
                   / sqrt(var_pop(sentiment_polarity) * var_pop(next_5d_return)) END
  FROM earnings_event_returns WHERE sentiment_polarity IS NOT NULL AND next_5d_return IS NOT NULL
)"""
    return sentiment, events, buckets, corr


# Reference SQL as CTEs (over transcript_text, sentiment_lexicon and daily_returns).
SENTIMENT_CTE, EVENTS_CTE, BUCKETS_CTE, CORRELATION_CTE = _sql()

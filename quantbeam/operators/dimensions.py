"""Dimensions: the trading calendar, type-2 company versions and the ticker dimension."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantbeam.functions.cells import utc_date
from quantbeam.operators.dedup import latest_by

OPEN_END = dt.date(2099, 12, 31)
DIMENSION_START = dt.date(2004, 1, 1)
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Holiday:
    """A yearly holiday: a fixed day of a month, or the nth (or last, n = -1)
    given weekday (Monday = 0) of a month."""
    name: str
    month: int
    day: int | None = None
    weekday: int | None = None
    nth: int | None = None

    def matches(self, date: Column) -> Column:
        day = F.dayofmonth(date)
        cond = F.month(date) == self.month
        if self.day is not None:
            return cond & (day == self.day)
        cond = cond & (F.weekday(date) == self.weekday)
        if self.nth == -1:
            return cond & (F.month(F.date_add(date, 7)) != self.month)
        return cond & day.between((self.nth - 1) * 7 + 1, self.nth * 7)


# The eight market holidays of the calendar; a holiday on a weekend is flagged, never moved.
MARKET_HOLIDAYS = (
    Holiday("New Year's Day", 1, day=1),
    Holiday("MLK Day", 1, weekday=0, nth=3),
    Holiday("Presidents Day", 2, weekday=0, nth=3),
    Holiday("Memorial Day", 5, weekday=0, nth=-1),
    Holiday("Independence Day", 7, day=4),
    Holiday("Labor Day", 9, weekday=0, nth=1),
    Holiday("Thanksgiving", 11, weekday=3, nth=-1),
    Holiday("Christmas Day", 12, day=25),
)


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def dim_date(spark: SparkSession, start="2000-01-01", end="2100-12-31",
             holidays=MARKET_HOLIDAYS) -> DataFrame:
    """One row per day from ``start`` to ``end``: calendar parts, holiday flag
    and name, trading-day flag and a running trading-day number.

    The running number is a two-level prefix count (within each year, plus
    the trading days of earlier years), so no window gathers the whole
    calendar into one partition.
    """
    first, last = _as_date(start), _as_date(end)
    days = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    month, day, weekday = F.month("date"), F.dayofmonth("date"), F.weekday("date")
    name = None
    for h in holidays:
        hit = h.matches(F.col("date"))
        name = F.when(hit, F.lit(h.name)) if name is None else name.when(hit, F.lit(h.name))
    cal = days.select("date",
                      F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                      month.alias("month"), day.alias("day"), weekday.alias("day_of_week"),
                      name.alias("holiday_name"))
    cal = cal.select("date", "year", "quarter", "month", "day", "day_of_week",
                     ((F.col("day_of_week") < 5) & F.col("holiday_name").isNull()).alias("is_trading_day"),
                     F.col("holiday_name").isNotNull().alias("is_holiday"), "holiday_name")
    in_year = F.sum(F.col("is_trading_day").cast("int")).over(
        Window.partitionBy("year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    per_year = cal.groupBy("year").agg(F.sum(F.col("is_trading_day").cast("int")).alias("n"))
    before = per_year.select(
        "year", F.coalesce(F.sum("n").over(Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("before"))
    return (cal.withColumn("__in_year", in_year)
            .join(F.broadcast(before), "year")
            .select("date", "year", "quarter", "month", "day", "day_of_week", "is_trading_day", "is_holiday",
                    "holiday_name",
                    F.when(F.col("is_trading_day"), F.col("before") + F.col("__in_year") - 1)
                    .cast("int").alias("trading_day_offset")))


def profile_pivot(kv: DataFrame) -> DataFrame:
    """company_name, sector and industry of each landing that has all three
    keys (matched exactly); a repeated key's last line wins; values may be
    NULL.  One grouped aggregate per landing."""
    keys = {"company_name": "shortName", "sector": "sector", "industry": "industry"}
    aggs = [F.max_by("value", F.when(F.col("metric") == k, F.col("line_no"))).alias(c) for c, k in keys.items()]
    aggs.append(F.count_distinct(F.when(F.col("metric").isin(*keys.values()), F.col("metric"))).alias("__keys"))
    return (kv.groupBy("file_id", "ticker", "received_at").agg(*aggs)
            .where(F.col("__keys") == 3)
            .select("file_id", "ticker", "company_name", "sector", "industry",
                    utc_date(F.col("received_at")).alias("report_date")))


def scd2_history(obs: DataFrame, valid_from: str = "last") -> DataFrame:
    """Type-2 versions of each ticker's sector and industry.

    ``obs`` has ticker, company_name, sector, industry, report_date and an
    ordering column file_id.  A version opens at a ticker's first observation
    and whenever sector or industry differs (NULL equals NULL) from the
    previous observation.  company_name comes from the version's first
    observation; valid_from is the report_date of its last observation
    (``valid_from="first"`` takes the first); valid_to is the day before the
    next version opens, or 2099-12-31 for the current version.
    """
    w = Window.partitionBy("ticker").orderBy("report_date", "file_id")
    changed = (~F.col("sector").eqNullSafe(F.lag("sector").over(w))
               | ~F.col("industry").eqNullSafe(F.lag("industry").over(w))
               | (F.row_number().over(w) == 1))
    marked = obs.withColumn("__new", changed.cast("int"))
    versioned = marked.withColumn("__version", F.sum("__new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    order = F.struct("report_date", "file_id")
    versions = versioned.groupBy("ticker", "__version").agg(
        F.min_by("company_name", order).alias("company_name"),
        F.min_by("sector", order).alias("sector"),
        F.min_by("industry", order).alias("industry"),
        F.min("report_date").alias("__first"),
        F.max("report_date").alias("__last"))
    vw = Window.partitionBy("ticker").orderBy("__version")
    nxt = F.lead("__first").over(vw)
    start_col = F.col("__last") if valid_from == "last" else F.col("__first")
    return versions.select(
        "ticker", "company_name", "sector", "industry",
        start_col.alias("valid_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)).alias("valid_to"),
        nxt.isNull().alias("is_current"))


def dim_ticker(tickers: DataFrame, profile_files: DataFrame, pivot: DataFrame) -> DataFrame:
    """The ticker dimension: one current version per ticker from 2004-01-01.

    A ticker's profile is its newest profile landing; when that landing has
    a complete profile its values are used, NULLs kept, otherwise (also with
    no profile at all) company_name, sector and industry are Unknown.
    """
    from quantbeam.sources.profiles import PROFILE_NAME
    landings = profile_files.select("file_id", F.regexp_extract("file_path", PROFILE_NAME, 1).alias("ticker"),
                                    "landed_at")
    newest = latest_by(landings, ["ticker"], [F.col("landed_at").desc(), F.col("file_id").desc()])
    prof = newest.join(pivot.select("file_id", F.lit(True).alias("__ok"), "company_name", "sector", "industry"),
                       "file_id", "left")
    joined = tickers.select("ticker").join(prof.select("ticker", "__ok", "company_name", "sector", "industry"),
                                           "ticker", "left")

    def val(c):
        return F.when(F.col("__ok").isNull(), F.lit(UNKNOWN)).otherwise(F.col(c)).alias(c)

    obs = joined.select("ticker", val("company_name"), val("sector"), val("industry"),
                        F.lit(DIMENSION_START).alias("report_date"), F.lit(0).alias("file_id"))
    return scd2_history(obs)


# Reference SQL: the default calendar, written with day-of-month ranges.
DIM_DATE_CTE = """
dim_named AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2000-01-01', DATE '2100-12-31', INTERVAL 1 DAY) t(d)
),
dim_parts AS (
  SELECT date, CAST(year(date) AS INT) AS year, CAST(quarter(date) AS INT) AS quarter,
         CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day,
         CAST(isodow(date) - 1 AS INT) AS day_of_week,
         CASE WHEN month(date) = 1 AND day(date) = 1 THEN 'New Year''s Day'
              WHEN month(date) = 1 AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21 THEN 'MLK Day'
              WHEN month(date) = 2 AND isodow(date) = 1 AND day(date) BETWEEN 15 AND 21 THEN 'Presidents Day'
              WHEN month(date) = 5 AND isodow(date) = 1 AND day(date) >= 25 THEN 'Memorial Day'
              WHEN month(date) = 7 AND day(date) = 4 THEN 'Independence Day'
              WHEN month(date) = 9 AND isodow(date) = 1 AND day(date) <= 7 THEN 'Labor Day'
              WHEN month(date) = 11 AND isodow(date) = 4 AND day(date) >= 24 THEN 'Thanksgiving'
              WHEN month(date) = 12 AND day(date) = 25 THEN 'Christmas Day' END AS holiday_name
  FROM dim_named
),
dim_date AS (
  SELECT date, year, quarter, month, day, day_of_week,
         (day_of_week < 5 AND holiday_name IS NULL) AS is_trading_day,
         holiday_name IS NOT NULL AS is_holiday, holiday_name,
         CASE WHEN day_of_week < 5 AND holiday_name IS NULL THEN
           CAST(count(*) FILTER (WHERE day_of_week < 5 AND holiday_name IS NULL)
                OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INT) END
           AS trading_day_offset
  FROM dim_parts
)"""

# Reference SQL: profile pivot, type-2 history and the ticker dimension
# (over profile_kv from the profile source and statement_long).
DIMENSION_CTES = ["""
profile_pivot AS (
  SELECT file_id, ticker,
         arg_max_null(value, line_no) FILTER (WHERE metric = 'shortName') AS company_name,
         arg_max_null(value, line_no) FILTER (WHERE metric = 'sector') AS sector,
         arg_max_null(value, line_no) FILTER (WHERE metric = 'industry') AS industry,
         CAST(received_at AS DATE) AS report_date
  FROM profile_kv WHERE metric <> ''
  GROUP BY file_id, ticker, received_at
  HAVING count(DISTINCT metric) FILTER (WHERE metric IN ('shortName', 'sector', 'industry')) = 3
)""", """
scd2_marks AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR sector IS DISTINCT FROM lag(sector) OVER w
                      OR industry IS DISTINCT FROM lag(industry) OVER w THEN 1 ELSE 0 END AS opens
  FROM profile_pivot WINDOW w AS (PARTITION BY ticker ORDER BY report_date, file_id)
),
scd2_versions AS (
  SELECT ticker, version, first(company_name ORDER BY report_date, file_id) AS company_name,
         first(sector ORDER BY report_date, file_id) AS sector,
         first(industry ORDER BY report_date, file_id) AS industry,
         min(report_date) AS first_seen, max(report_date) AS last_seen
  FROM (SELECT *, sum(opens) OVER (PARTITION BY ticker ORDER BY report_date, file_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM scd2_marks)
  GROUP BY ticker, version
),
scd2_history AS (
  SELECT ticker, company_name, sector, industry, last_seen AS valid_from,
         CAST(coalesce(lead(first_seen) OVER v - INTERVAL 1 DAY, DATE '2099-12-31') AS DATE) AS valid_to,
         lead(first_seen) OVER v IS NULL AS is_current
  FROM scd2_versions WINDOW v AS (PARTITION BY ticker ORDER BY version)
)""", """
dim_tickers AS (
  SELECT DISTINCT ticker FROM statement_long
  UNION ALL
  SELECT DISTINCT tickers FROM ticker_list_rows
  WHERE tickers IS NOT NULL AND NOT EXISTS (SELECT 1 FROM statement_long)
),
profile_newest AS (
  SELECT file_id, regexp_extract(file_path, '(?:^|/)([^/]*)_profile_metadata[.]csv$', 1) AS ticker
  FROM profile_files
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY landed_at DESC, file_id DESC) = 1
),
dim_ticker AS (
  SELECT t.ticker,
         CASE WHEN p.file_id IS NULL THEN 'Unknown' ELSE p.company_name END AS company_name,
         CASE WHEN p.file_id IS NULL THEN 'Unknown' ELSE p.sector END AS sector,
         CASE WHEN p.file_id IS NULL THEN 'Unknown' ELSE p.industry END AS industry,
         DATE '2004-01-01' AS valid_from, DATE '2099-12-31' AS valid_to, true AS is_current
  FROM dim_tickers t LEFT JOIN profile_newest n ON n.ticker = t.ticker
  LEFT JOIN profile_pivot p ON p.file_id = n.file_id
)"""]

"""Statement figures as they were known over time: revisions, and fundamentals by arrival date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantbeam.functions.cells import to_double, utc_date
from quantbeam.functions.numeric import relative_change, safe_ratio
from quantbeam.operators.asof import asof_join
from quantbeam.operators.fundamentals import MEASURES, headline_figures
from quantbeam.operators.ranks import with_lower_counts
from quantbeam.operators.returns import dealt_by_ticker
from quantbeam.session import stored
from quantbeam.sources.statements import statement_cells

FIGURE = ("ticker", "report_type", "freq", "metric", "period_date")
# A statement file takes as much memory as about so many price rows.
FILE_ROWS = 10
KNOWN_COLUMNS = ("fiscal_date", "report_type", "freq", *MEASURES)


def statement_restatements(index: DataFrame, files: DataFrame) -> DataFrame:
    """Every reported figure that a later delivery changed, with the old and new value.

    ``index`` holds all landings, not only the latest.  Cells without a valid
    period or a decimal number are ignored, so a blank between two numbers hides
    no change.  A landing that gives a figure several times counts with its last
    cell.  Each landing is compared with the nearest earlier one that gives the
    figure, in order of arrival, then file id.
    """
    cells = statement_cells(index.drop("file_path", "fiscal_date"), files).withColumn("number", to_double(F.col("value")))
    given = (cells.where("period_date IS NOT NULL AND number IS NOT NULL")
             .groupBy(*FIGURE, "file_id", "received_at")
             .agg(F.max_by("number", F.struct("line_pos", "period_pos")).alias("new_value")))
    arrival = Window.partitionBy(*FIGURE).orderBy("received_at", "file_id")
    return (given.withColumn("old_value", F.lag("new_value").over(arrival))
            .where("old_value <> new_value")
            .select(*FIGURE, "file_id", "received_at", "old_value", "new_value",
                    relative_change(F.col("new_value"), F.col("old_value")).alias("relative_change")))


def _states(spans: DataFrame, keys: list[str], pick) -> DataFrame:
    """What holds from one change to the next: (keys, since, until, state) rows.

    ``spans`` has ``since``, ``until`` (exclusive, NULL: for good) and ``facts``.
    ``pick`` turns the array of facts that hold on a day into the state.  Only the
    days on which something changes are visited, and a key's statements are few,
    so they travel as one list.
    """
    listed = spans.groupBy(*keys).agg(F.collect_list(F.struct("since", "until", "facts")).alias("spans"))
    days = F.array_sort(F.array_distinct(F.array_compact(F.concat("spans.since", "spans.until"))))
    each = listed.withColumn("days", days).select("*", F.posexplode("days").alias("pos", "day"))
    holds = F.filter("spans", lambda s: (s["since"] <= F.col("day")) & (s["until"].isNull() | (s["until"] > F.col("day"))))
    return each.select(*keys, F.col("day").alias("since"), F.get("days", F.col("pos") + 1).alias("until"),
                       pick(F.transform(holds, lambda s: s["facts"])).alias("state"))


def known_fundamentals(index: DataFrame, files: DataFrame) -> DataFrame:
    """(ticker, since, statement columns): the newest period known from each day on.

    A landing counts from its arrival day (UTC) until the next one for the same
    report and fiscal date, a period from its own date at the earliest.  Rows
    without a statement mark days from which none is known any more.
    """
    same = Window.partitionBy("ticker", "report_type", "freq", "fiscal_date").orderBy("received_at", "file_id")
    size = files.count() * FILE_ROWS
    valid = (dealt_by_ticker(index, size).withColumn("since", utc_date(F.col("received_at")))
             .withColumn("until", F.lead("since").over(same))
             .where("until IS NULL OR until > since"))
    cells = statement_cells(valid.select("file_id", "ticker", "report_type", "freq", "since", "until"),
                            dealt_by_ticker(files, size, "file_id"))
    by_file = (cells.where("period_date IS NOT NULL").groupBy("ticker", "period_date", "since", "until")
               .agg(*headline_figures()))
    figures = ["report_type", "freq", *MEASURES]

    def merged(facts: Column) -> Column:
        best = [F.array_max(facts.getField(c)).alias(c) for c in figures]
        return F.when(F.size(facts) > 0, F.struct(*best))

    periods = _states(by_file.withColumn("facts", F.struct(*figures)), ["ticker", "period_date"], merged)
    spans = (periods.where("state IS NOT NULL")
             .withColumn("since", F.greatest("since", "period_date")).where("until IS NULL OR until > since")
             .withColumn("facts", F.struct(F.col("period_date").alias("fiscal_date"), *[f"state.{c}" for c in figures])))
    return _states(spans, ["ticker"], F.array_max).select("ticker", "since", *[f"state.{c}" for c in KNOWN_COLUMNS])


def point_in_time_fundamentals(fact: DataFrame, index: DataFrame, files: DataFrame) -> DataFrame:
    """Every daily price row with the fundamentals that had arrived by that day, and price-to-book.

    Later filings and revisions never change earlier days, so backtests may use
    every row.  The number of price rows is kept.
    """
    prices = fact.select("ticker", F.col("date").alias("price_date"), "close")
    known = asof_join(prices, known_fundamentals(index, files), by="ticker", left_on="price_date", right_on="since",
                      right_cols=KNOWN_COLUMNS)
    return known.withColumn("price_to_book", safe_ratio(F.col("close"), F.col("book_value_per_share")))


def trailing_year_fundamentals(long: DataFrame, tickers: DataFrame) -> DataFrame:
    """Revenue and profit of the last twelve months per company and quarter, and the margin's rank in its sector.

    ``long`` holds statement rows and ``tickers`` the sector of each ticker.  Figures
    are placed by calendar month.  A trailing sum needs all four quarters, three
    months apart; of several figures the latest delivered one counts, then the greatest.
    """
    figure = F.struct("received_at", to_double(F.col("value")).alias("number"))
    latest = lambda metric: F.max(F.when(F.col("metric") == metric, figure))["number"]
    months = (long.where((F.col("freq") == "quarterly") & F.col("period_date").isNotNull() & to_double(F.col("value")).isNotNull())
              .groupBy("ticker", F.last_day("period_date").alias("quarter_end"))
              .agg(latest("TotalRevenue").alias("revenue"), latest("NetIncome").alias("net_income"))
              .withColumn("month", F.year("quarter_end") * 12 + F.month("quarter_end")))
    by_month = Window.partitionBy("ticker").orderBy("month")
    back = lambda column, n: F.max(column).over(by_month.rangeBetween(-n, -n))
    year = lambda column: back(column, 0) + back(column, 3) + back(column, 6) + back(column, 9)
    quarters = months.select("ticker", "quarter_end", "revenue", relative_change(F.col("revenue"), back("revenue", 12)).alias("revenue_growth"),
                             year("revenue").alias("revenue_ttm"), year("net_income").alias("net_income_ttm")).where("revenue IS NOT NULL")
    margin = safe_ratio(F.col("net_income_ttm"), F.col("revenue_ttm"))
    rows = quarters.withColumn("net_margin_ttm", margin).join(tickers.select("ticker", "sector"), "ticker", "left")
    rows = stored(rows.withColumn("__order", F.coalesce(-F.col("net_margin_ttm"), F.lit(float("inf")))), "trailing-year")
    return with_lower_counts(rows, ["quarter_end", "sector"], "__order").select(
        "ticker", "quarter_end", "sector", "revenue", "revenue_growth", "revenue_ttm", "net_income_ttm", "net_margin_ttm",
        (F.col("lower") + 1).cast("int").alias("margin_rank"))

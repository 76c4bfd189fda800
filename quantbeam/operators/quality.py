"""Data-quality rules over cleaned prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")


def _shown(name: str) -> Column:
    """name=value, decimals printed with their six places, volume as an integer."""
    return F.concat(F.lit(f"{name}="), F.col(name).cast("string"))


def _issue(rule: str, fires: Column, *cols: str) -> Column:
    details = F.concat_ws(" ", *[_shown(c) for c in cols])
    return F.when(fires, F.struct(F.lit(rule).alias("rule_name"), details.alias("issue_details")))


def price_rules() -> list[tuple]:
    """The eleven price rules: name, when it fires, columns to show; a NULL operand never fires."""
    h, lo = F.col("high"), F.col("low")
    return [
        *[("price_positive", F.col(c) <= 0, c) for c in PRICE_COLUMNS],
        ("volume_non_negative", F.col("volume") < 0, "volume"),
        ("high_gte_low", h < lo, "high", "low"),
        ("high_gte_open", h < F.col("open"), "high", "open"),
        ("high_gte_close", h < F.col("close"), "high", "close"),
        ("low_lte_open", lo > F.col("open"), "low", "open"),
        ("low_lte_close", lo > F.col("close"), "low", "close"),
    ]


def price_quality_issues(prices: DataFrame) -> DataFrame:
    """One row per rule violation of a cleaned price row, in a single scan.

    The violations of an offending row are built as an array and exploded, so the
    rules cost one pass and no shuffle.  Offending rows are only logged; the caller
    keeps them in the cleaned prices.
    """
    rules = price_rules()
    offending = prices.where(reduce(lambda a, b: a | b, [fires for _, fires, *_ in rules]))
    issues = F.explode(F.filter(F.array(*[_issue(*rule) for rule in rules]), lambda x: x.isNotNull()))
    return (offending.select("ticker", "date", issues.alias("i"))
            .select(F.lit("silver").alias("layer"), F.lit("price").alias("dataset"),
                    "ticker", F.col("date").alias("business_date"),
                    F.col("i.rule_name").alias("rule_name"),
                    F.col("i.issue_details").alias("issue_details"),
                    F.concat(F.coalesce(F.col("ticker"), F.lit("")), F.lit("|"),
                             F.date_format("date", "yyyy-MM-dd")).alias("record_payload")))


def _sql():
    from quantbeam.functions.sqltext import with_ctes
    from quantbeam.operators.dedup import PRICE_CLEAN_CTE
    from quantbeam.sources.prices import PRICE_RAW_CTES

    def shown(c):
        return f"'{c}=' || CAST({c} AS VARCHAR)"

    rules = [(f"price_positive", f"{c} <= 0", [c]) for c in PRICE_COLUMNS] + [
        ("volume_non_negative", "volume < 0", ["volume"]),
        ("high_gte_low", "high < low", ["high", "low"]),
        ("high_gte_open", "high < open", ["high", "open"]),
        ("high_gte_close", "high < close", ["high", "close"]),
        ("low_lte_open", "low > open", ["low", "open"]),
        ("low_lte_close", "low > close", ["low", "close"]),
    ]
    parts = [f"""SELECT '{name}' AS rule_name, {" || ' ' || ".join(shown(c) for c in cols)} AS issue_details,
       ticker, date FROM price_clean WHERE {cond}""" for name, cond, cols in rules]
    body = ("SELECT 'silver' AS layer, 'price' AS dataset, ticker, date AS business_date, rule_name, issue_details, "
            "coalesce(ticker, '') || '|' || strftime(date, '%Y-%m-%d') AS record_payload FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")
    return with_ctes([*PRICE_RAW_CTES, PRICE_CLEAN_CTE], body)


# Reference SQL: one row per violated price rule.
PRICE_QUALITY_ISSUES_SQL = _sql()

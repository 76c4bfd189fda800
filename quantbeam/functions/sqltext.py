"""Helpers for the reference SQL kept beside each query.

The reference SQL restates what a query returns in plain SQL over the
landing tables (registered as views under their own names), so that tests
can compare the Spark job with an independent formulation in an embedded
engine.
"""

from __future__ import annotations

from quantbeam.functions.cells import DECIMAL_PATTERN, NULL_TOKENS


def with_ctes(ctes: list[str], body: str) -> str:
    """Join common table expressions and a final SELECT into one statement."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()


def clean(cell: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    return f"(CASE WHEN trim({cell}) = '' OR lower(trim({cell})) IN ({tokens}) THEN NULL ELSE trim({cell}) END)"


def is_number(expr: str) -> str:
    return f"regexp_full_match({expr}, '{DECIMAL_PATTERN.strip('^$')}')"


def price(expr: str) -> str:
    return (f"(CASE WHEN {is_number(expr)} THEN "
            f"TRY_CAST(round(TRY_CAST({expr} AS DECIMAL(38,18)), 6) AS DECIMAL(18,6)) END)")


def volume(expr: str) -> str:
    return f"(CASE WHEN {is_number(expr)} THEN TRY_CAST(trunc(TRY_CAST({expr} AS DOUBLE)) AS BIGINT) END)"


def as_double(expr: str) -> str:
    return f"(CASE WHEN {is_number(expr)} THEN TRY_CAST({expr} AS DOUBLE) END)"


def iso_date(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)")


def round_half_up(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} + 0.0)"


def ratio(num: str, den: str) -> str:
    """(num) / (den) as doubles, NULL on a zero denominator."""
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"

"""Daily price files: bulk scan, raw ingestion and per-file facts.

A price file arrives as one ``price_files`` row (path, arrival time and CSV
header) and its data lines as ``price_lines`` rows holding the raw cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.functions.cells import cell_is_bad, clean_cell, iso_date, to_double, to_price, to_volume

# CSV header names of the cell columns, in the order the vendor writes them.
HEADER_COLUMNS = {
    "Date": "date", "Ticker": "ticker", "Open": "open", "High": "high", "Low": "low",
    "Close": "close", "Adj Close": "adj_close", "Volume": "volume",
}
NUMERIC_CELLS = ("open", "high", "low", "close", "adj_close", "volume")
PRICE_CELLS = ("open", "high", "low", "close", "adj_close")

FILE_NAME_DATE = r"(?:^|/)price_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def file_name_date(path: Column) -> Column:
    """The market date of a price file, from its name ``price_YYYY-MM-DD.csv``."""
    return iso_date(F.regexp_extract(path, FILE_NAME_DATE, 1))


def _has_column(header: Column, name: str) -> Column:
    return F.array_contains(F.transform(F.split(header, ","), lambda h: F.trim(h)), name)


def header_flags(files: DataFrame) -> DataFrame:
    """Per landing, which columns its header has (computed once per file, not per line)."""
    return files.select("file_id", "file_path", "landed_at",
                        *[_has_column(F.col("header"), h).alias(f"__has_{c}") for h, c in HEADER_COLUMNS.items()])


def _cells_in_header(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines with their file's header; cells of columns the header lacks are NULL."""
    df = lines.join(header_flags(files), "file_id")
    out = [F.col(c) for c in ("line_id", "file_id", "line_no", "file_path", "landed_at")]
    for col in HEADER_COLUMNS.values():
        out.append(F.when(F.col(f"__has_{col}"), F.col(col)).alias(col))
    return df.select(*out)


def price_csv_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Bulk history scan: every line with declared types, never failing on a cell.

    date is the Date cell as yyyy-MM-dd; numbers become doubles and any text
    that is not a number becomes NULL.
    """
    df = _cells_in_header(lines, files)
    return df.select(
        "line_id",
        iso_date(clean_cell("date")).alias("date"),
        F.col("ticker"),
        *[to_double(clean_cell(c)).alias(c) for c in NUMERIC_CELLS],
    )


def price_file_facts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landing: line count and unreadable cells.

    This is a per-file aggregate, planned as a partial aggregate on each scan
    partition, so only one small row per file and partition is shuffled.  It holds
    numbers only: for a text, Spark would sort all lines by file first.
    """
    bad = F.lit(False)
    for c in NUMERIC_CELLS:
        bad = bad | cell_is_bad(c)
    per_file = (lines.groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.sum(bad.cast("int")).alias("bad_cells")))
    return (files.join(per_file, "file_id", "left")
            .select("file_id", "file_path", "landed_at", "header",
                    file_name_date(F.col("file_path")).alias("market_date"),
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("bad_cells", F.lit(0)).alias("bad_cells")))


def loadable_price_files(facts: DataFrame) -> DataFrame:
    """Landings that load: a valid date in the name and no unreadable cell."""
    return facts.where(F.col("market_date").isNotNull() & (F.col("bad_cells") == 0))


def price_file_ingest(files: DataFrame, lines: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Raw price rows of every loadable landing, dated by the file name.

    A file loads whole or not at all: a file whose name has no valid date, or
    that holds any numeric cell that is not a number, contributes no row (so
    every cell of a loaded file is known to be a number or NULL).
    Prices are decimal(18,6) rounded half up; volume is read as a float and
    truncated; received_at is the landing time.  Each landing loads on its
    own, so rescans repeat rows (the raw layer is append-only).
    """
    if facts is None:
        facts = price_file_facts(files, lines)
    ok = loadable_price_files(facts).select("file_id", "market_date")
    df = _cells_in_header(lines, files).join(ok, "file_id")
    return df.select(
        "line_id", "file_id",
        F.col("ticker"),
        F.col("market_date").alias("date"),
        # Every text for "no value" is NULL as a decimal; as a float, "nan" would be a value.
        *[to_price(F.col(c), checked=True).alias(c) for c in PRICE_CELLS],
        to_volume(clean_cell("volume"), checked=True).alias("volume"),
        F.col("landed_at").alias("received_at"),
    )


def price_file_hash(files: DataFrame, lines: DataFrame) -> DataFrame:
    """MD5 and first ticker of each landing rebuilt as CSV text: header, then each line's cells
    in header order joined by commas (blank for NULL), every line ending in a
    newline.  A file is the unit of the hash, so its lines are gathered into
    one group; files are bounded (one feed's tickers for one day)."""
    df = lines.join(files.select("file_id", "header"), "file_id")
    names = F.split(F.col("header"), ",")
    row_text = F.array_join(
        F.transform(names, lambda h: _cell_for_header(h)), ",", "")
    # Under the vendor's full header the columns need not be looked up by name in every line.
    in_order = [F.coalesce(c, F.lit("")) for c in HEADER_COLUMNS.values()]
    full = F.concat(in_order[0], *[part for c in in_order[1:] for part in (F.lit(","), c)])
    row_text = F.when(F.col("header") == ",".join(HEADER_COLUMNS), full).otherwise(row_text)
    per_file = (df.groupBy("file_id")
                .agg(F.array_sort(F.collect_list(F.struct(F.col("line_no"), F.col("line_id"),
                                                          F.concat(row_text, F.lit("\n")).alias("text")))).alias("rows"),
                     F.max(F.when(F.col("line_no") == 1, F.col("ticker"))).alias("first_ticker")))
    body = F.array_join("rows.text", "")
    return (files.join(per_file, "file_id", "left")
            .select("file_id",
                    F.md5(F.concat(F.col("header"), F.lit("\n"), F.coalesce(body, F.lit("")))).alias("file_hash"), "first_ticker"))


def _cell_for_header(h: Column) -> Column:
    expr = None
    for header_name, col in HEADER_COLUMNS.items():
        expr = F.when(h == header_name, F.col(col)) if expr is None else expr.when(h == header_name, F.col(col))
    return expr


# Reference SQL: raw price rows of loadable landings.
def _price_cell_sql(col: str, header_name: str) -> str:
    from quantbeam.functions.sqltext import clean
    return f"(CASE WHEN list_contains(list_transform(string_split(f.header, ','), lambda h: trim(h)), '{header_name}') THEN {clean('l.' + col)} END)"


def _raw_cte() -> list[str]:
    from quantbeam.functions import sqltext as s
    bad = " OR ".join(f"({s.clean(c)} IS NOT NULL AND NOT {s.is_number(s.clean(c))})" for c in NUMERIC_CELLS)
    facts = f"""
price_file_facts AS (
  SELECT f.file_id, f.file_path, f.landed_at, f.header,
         {s.iso_date("regexp_extract(f.file_path, '(?:^|/)price_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv$', 1)")} AS market_date,
         coalesce(l.n_lines, 0) AS n_lines, coalesce(l.bad_cells, 0) AS bad_cells, l.first_ticker
  FROM price_files f LEFT JOIN (
    SELECT file_id, count(*) AS n_lines,
           sum(CASE WHEN {bad} THEN 1 ELSE 0 END) AS bad_cells,
           max(CASE WHEN line_no = 1 THEN ticker END) AS first_ticker
    FROM price_lines GROUP BY file_id) l ON l.file_id = f.file_id
)"""
    names = {v: k for k, v in HEADER_COLUMNS.items()}
    prices = ", ".join(f"{s.price(_price_cell_sql(c, names[c]))} AS {c}" for c in PRICE_CELLS)
    raw = f"""
price_raw AS (
  SELECT l.line_id, l.file_id, l.ticker, f.market_date AS date, {prices},
         {s.volume(_price_cell_sql('volume', 'Volume'))} AS volume, f.landed_at AS received_at
  FROM price_lines l JOIN price_file_facts f ON f.file_id = l.file_id
  WHERE f.market_date IS NOT NULL AND f.bad_cells = 0
)"""
    return [facts, raw]


PRICE_RAW_CTES = _raw_cte()

PRICE_FILE_INGEST_SQL = "WITH " + ",\n".join(c.strip() for c in PRICE_RAW_CTES) + "\nSELECT * FROM price_raw"


def _scan_sql() -> str:
    from quantbeam.functions import sqltext as s
    names = {v: k for k, v in HEADER_COLUMNS.items()}
    nums = ", ".join(f"{s.as_double(_price_cell_sql(c, names[c]))} AS {c}" for c in NUMERIC_CELLS)
    return f"""
SELECT l.line_id, {s.iso_date(_price_cell_sql('date', 'Date'))} AS date,
       (CASE WHEN list_contains(string_split(f.header, ','), 'Ticker') THEN l.ticker END) AS ticker, {nums}
FROM price_lines l JOIN price_files f ON f.file_id = l.file_id"""


PRICE_CSV_SCAN_SQL = _scan_sql()

"""Line-first text cleaning: drop bad lines, then documents that lost too much."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.llm.text import WORD, word_list

SYMBOLS = "#*$%&|<>"
SEPARATORS = "»›•·"
WINDOW_WORDS = 5

# Phrases that mark a line as page furniture; matched without regard to case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "javascript is disabled",
    "lorem ipsum", "privacy policy", "sign up for our newsletter", "subscribe to our newsletter",
    "terms of service", "terms of use",
)
# Labels of menu entries; a line that consists of nothing else is navigation.
NAVIGATION = (
    "about", "back", "contact", "forward", "help", "home", "login", "logout", "menu", "next", "previous",
    "search", "share", "sitemap",
)
# A line fails if more than this share of its characters are symbols, separators or doubled ! and ? marks.
MAX_MARK_SHARE = 0.02
# A shorter line must end like a sentence.
TITLE_CHARS = 20
# A document that loses more than this share of its characters is rejected.
MAX_LOST_SHARE = 0.3


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_passes(line: Column) -> Column:
    """Whether a line is running text; blank lines pass.

    Punctuation: few symbols, one dollar or percent sign aside, few doubled
    exclamation or question marks, and a short line ends like a sentence.  Navigation: few separators and not only
    menu labels.  Boilerplate: none of the known phrases.
    """
    marks = F.regexp_count(line, F.lit(f"[{SYMBOLS}{SEPARATORS}]|[!?]{{2,}}")) - line.rlike("[$%]").cast("int")
    ends = line.rlike(r"""[.!?:;…。！？]["'’”»)\]]*\s*$""")
    labels = "|".join(NAVIGATION)
    # Labels are taken out one by one, since a repeated group would need stack space for every label of a long line.
    menu = line.rlike(rf"(?i)^\W*(?:{labels})\b") & ~F.regexp_replace(line, rf"(?i)\b(?:{labels})\b", "").rlike(r"\w")
    furniture = _let(F.lower(line), lambda low: reduce(or_, [F.contains(low, F.lit(p)) for p in BOILERPLATE]))
    return ~line.rlike(WORD) | (
        (marks <= F.length(line) * MAX_MARK_SHARE) & ((F.length(line) >= TITLE_CHARS) | ends) & ~menu & ~furniture)


def repeated_words(words: Column) -> Column:
    """Number of words inside five-word windows that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return _let(ordered, lambda o: _let(F.sort_array(F.transform(
            F.filter(F.transform(o, lambda x, i: F.struct(
                x["i"].alias("i"),
                (x["w"].eqNullSafe(F.get(o, i - 1)["w"]) | x["w"].eqNullSafe(F.get(o, i + 1)["w"])).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["i"])), _reach))

    def _reach(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda a, s: a + s)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashed, lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - WINDOW_WORDS + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(h, i + k) for k in range(1, WINDOW_WORDS)])))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def _chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def judge_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Clean every document line by line and judge what is left.

    Adds to the rows of ``docs`` (replacing columns of the same names):
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that repeat an earlier line), ``n_repeat_words`` (words in five-word
    windows found twice or more), ``base_failed`` (under ten words, or over a
    fifth of the words repeated), ``clean_text`` (the lines that pass, see
    :func:`line_passes`) and ``kept`` (the text did not fail and lost at most
    ``MAX_LOST_SHARE`` of its characters).  A null text counts as empty:
    it has no words, fails and keeps a null ``clean_text``.  Each row is judged
    alone, so repeated rows get equal results.
    """
    outputs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"]
    columns = [c for c in docs.columns if c.lower() not in outputs or c == text_column]
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.select(*columns, F.struct(
        _let(word_list(text), lambda w: F.struct(
            F.size(w).alias("n"), _chars(w).alias("chars"), repeated_words(w).alias("repeated"))).alias("words"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("symbols"),
        _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
             lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).alias("dup_lines"),
        F.array_join(F.filter(F.split(text, "\n"), line_passes), "\n").alias("clean")).alias("__q"))
    n_words, repeated = F.col("__q.words.n"), F.col("__q.words.repeated")
    failed = (n_words < 10) | (100 * repeated > 20 * n_words)
    chars = F.col("__q.words.chars")
    lost = F.length(text) - F.length("__q.clean")
    return counted.select(
        *columns, n_words.cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
        F.col("__q.symbols").cast("long").alias("n_symbols"), F.col("__q.dup_lines").cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"), failed.alias("base_failed"),
        (~failed & (lost <= F.length(text) * MAX_LOST_SHARE)).alias("kept"),
        F.when(F.col(text_column).isNotNull(), F.col("__q.clean")).alias("clean_text"))

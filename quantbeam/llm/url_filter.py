"""Judge URLs by host and path rules and by a weighted vocabulary.

Host rules decide first.  Other URLs are searched for all vocabulary terms at
once with an Aho-Corasick automaton; a term counts only between boundaries, so
"class" does not contain "ass".  The weights of the distinct terms found add up:
one strict term reaches the limit alone, soft terms only together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.llm.text import lower_ascii

# Terms of spam, gambling, adult and pharmacy sites; strict ones weigh 2, soft ones 1.
URL_TERMS = {
    "adult": 2, "camgirls": 2, "casino": 2, "escorts": 2, "hentai": 2, "malware": 2, "porn": 2, "spam": 2,
    "viagra": 2, "warez": 2, "xxx": 2,
    "ads": 1, "bet": 1, "bets": 1, "betting": 1, "bonus": 1, "cheap": 1, "crack": 1, "deals": 1, "free": 1,
    "jackpot": 1, "loan": 1, "loans": 1, "nude": 1, "pills": 1, "poker": 1, "sex": 1, "slots": 1, "track": 1,
    "tracker": 1, "win": 1,
}
REJECT_WEIGHT = 2


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is a host, a slash and an optional path, such as ``example.net/en/``.
    It fits the host and its subdomains if the URL's path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def vocabulary_hits(url: Column, terms: Mapping[str, int] = URL_TERMS) -> Column:
    """Distinct vocabulary terms in a URL, sorted; a null URL has none.

    A term counts if no letter or digit touches it on either side.
    """
    words = dict(terms)

    @F.pandas_udf("array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in words:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for batch in batches:
            yield batch.map(lambda u: _bounded(automaton, u.lower()) if u else [])
    return search(url)


def _bounded(automaton: ahocorasick.Automaton, url: str) -> Sequence[str]:
    found = set()
    for end, term in automaton.iter(url):
        start = end - len(term)
        if not (start >= 0 and url[start].isalnum()) and not url[end + 1:end + 2].isalnum():
            found.add(term)
    return sorted(found)


def judge_urls(pages: DataFrame, rules: Mapping[str, str], *, terms: Mapping[str, int] = URL_TERMS,
               reject_weight: int = REJECT_WEIGHT, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``terms`` and ``verdict`` (``allow`` or ``block``) to each row.

    ``rules`` maps a rule to its verdict; columns of these names are replaced.
    A URL that is null or has no ``://`` has an empty host and path, fits no rule
    and is judged by its terms alone.
    """
    outputs = ["host", "path", "rule", "terms", "verdict"]
    columns = [F.col(c) for c in pages.columns if c.lower() not in outputs or c == url_column]
    url = F.col(url_column)
    weights = F.create_map(*[F.lit(x) for pair in terms.items() for x in pair])
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    judged = pages.select(*columns, url_host(url).alias("host"), url_path(url).alias("path"), vocabulary_hits(url, terms).alias("terms"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    weight = F.aggregate("terms", F.lit(0), lambda total, term: total + weights[term])
    by_terms = F.when(weight >= reject_weight, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(F.try_element_at(verdicts, F.col("rule")), by_terms))

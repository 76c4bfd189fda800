"""Corpus operators against brute force, on small made-up documents with odd rows."""

import base64
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quantbeam.llm import (chat, decontamination, language_model, licenses, line_dedup, line_quality, mixing, simhash,
                           token_lengths, url_filter)
from quantbeam.llm.components import connected_components
from quantbeam.llm.text import word_count

SCHEMA = "doc_id long, text string, source string, size string, `rank` int, id int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and long texts, null ids, and extra columns with clashing names."""
    long = " ".join(f"word{i % 997}" for i in range(60_000)) + "."
    texts = [None, "", " \t\n\n", "One.", long, "Same text of a few plain words for everyone to read.", "A\x0bb\x1cc é\n"]
    rows = [(i, t, s, "x", None, 1) for i, (t, s) in enumerate(zip(texts, ["a", None, "b", "a", "b", "b", None]))]
    return spark.createDataFrame([*rows, rows[5], rows[5], (None, texts[5], "b", "x", 3, 1), (None, None, None, None, None, None)], SCHEMA)


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def everything(spark, docs, terms):
    """Each operator over ``docs``, as (name, rows)."""
    benchmark = spark.createDataFrame([(1, terms), (None, None), (2, "too short")], "item_id long, text string")
    yield "mix", mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1, 2, 3]), word_count(F.col("text")))
    yield "quality", line_quality.judge_quality(docs)
    yield "near", simhash.near_duplicates(docs)
    yield "near kept", simhash.drop_near_duplicates(docs)
    yield "lines", line_dedup.drop_repeated_lines(docs, min_words=5)
    yield "leaks", decontamination.drop_contaminated(docs, benchmark)
    yield "scores", language_model.score_documents(docs, F.col("doc_id") == 5)
    yield "licenses", licenses.scan_licenses(docs)
    yield "urls", url_filter.judge_urls(docs, {"net/": "block"}, url_column="text")


def test_odd_rows_have_a_defined_result(spark, odd_docs):
    got = {name: rows.collect() for name, rows in everything(spark, odd_docs, "same text of a few plain words")}
    n = odd_docs.count()
    for name in ("mix", "quality", "near", "lines", "scores", "urls"):
        assert len(got[name]) == n, name
    assert all(r.taken == 0 for r in got["mix"] if not words(r.text))
    assert not any(r.kept for r in got["quality"] if len(words(r.text)) < 10)
    copies = [r for r in got["near kept"] if r.text and r.text.startswith("Same")]
    assert [r.doc_id for r in copies] == [5]
    assert not any(r.text and r.text.startswith("Same") for r in got["leaks"]) and len(got["leaks"]) == n - 4
    assert [r.size for r in got["lines"] if r.doc_id == 0] == ["x"]


def test_empty_tables_give_empty_results(spark, odd_docs):
    for name, rows in everything(spark, odd_docs.limit(0), "same text of a few plain words"):
        assert rows.collect() == [], name
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).collect() == []
    assert token_lengths.length_histogram(odd_docs.limit(0), F.length("text")).collect() == []


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randint(1, 30)), "big" if i % 3 else f"s{i % 4}") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9999, "tiny text", "a")], "doc_id long, text string, source string")
    weights = mixing.cyclic_weights(docs, [1, 2, 3])
    mix = lambda: mixing.mix_sources(docs, weights, word_count(F.col("text"))).select("doc_id", "source", "size", "source_size", "target", "taken")
    got = mix().collect()
    assert sorted(got) == sorted(mix().collect())
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["a"] == 3 * size["a"] == taken["a"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in size)
    assert sum(taken.values()) <= sum(size.values())


def test_every_part_of_the_mix_keeps_the_weights(spark):
    docs = spark.createDataFrame([(i, "word", "a" if i < 600 else "b") for i in range(1200)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    mix = mixing.mixture(mixing.mix_sources(docs, weights, F.lit(1))).collect()
    assert len(mix) == 1200 and {r["pass"] for r in mix} == {0, 1}
    for start in range(0, 1200, 100):
        assert 74 <= sum(r.source == "a" for r in mix[start:start + 100]) <= 76


def test_quality_figures_match_plain_python(spark):
    rng = random.Random(2)
    texts = ["\n".join(" ".join(rng.choice(["a", "bb", "c#", "é|"]) for _ in range(rng.randint(0, 9))) for _ in range(6)) for _ in range(80)]
    rows = line_quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        w = words(r.text)
        grams = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
        lines = [x for x in r.text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(r.text.count(c) for c in "#*$%&|<>")


def test_line_rules(spark):
    prose = "This is a plain sentence that everybody may read in peace."
    cases = {prose: True, "": True, "Home | News | Sport": False, "Home": False, "HOME >> MENU": False,
             "Read our privacy policy before you go on to the next page.": False, "WOW!! BUY!! NOW!! IT!! IS!! CHEAP!!": False,
             "He paid $5 for the book and went home.": True, "Sales rose 20% in the last quarter.": True,
             "home " * 200_000: False, "home " * 200_000 + "and away.": True, " " * 1_000_000 + "Home": False}
    got = spark.createDataFrame([(c,) for c in cases], "line string").select("line", line_quality.line_passes(F.col("line")).alias("ok"))
    assert {r.line: r.ok for r in got.collect()} == cases


def test_near_links_match_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5))) & (2**64 - 1) for b in base for _ in range(8)}
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    got = {tuple(r) for r in simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(1, 41)) and all(got[i] == 100 for i in range(101, 130))


def test_repeated_runs_match_brute_force(spark):
    rng = random.Random(5)
    docs = [(d, [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(0, 14))]) for d in range(60)]
    frame = spark.createDataFrame([(d, "\n".join(ls)) for d, ls in docs], "doc_id long, text string")
    for least in (3, 6):
        seen, want = set(), defaultdict(set)
        for d, lines in docs:
            for i in range(len(lines)):
                for j in range(i, len(lines)):
                    run = tuple(lines[i:j + 1])
                    if len(" ".join(run).split()) >= least:
                        want[d].update(range(i, j + 1) if run in seen else ())
                        seen.add(run)
        got = {r.id: set(r.places) for r in line_dedup.repeated_lines(frame, least).collect()}
        assert got == {d: places for d, places in want.items() if places}


def test_benchmark_items_are_found_when_edited(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(30)] for _ in range(20)]
    noise = lambda n: [word() for _ in range(n)]
    edited = lambda item: [w if i % 7 else word() for i, w in enumerate(item)]
    docs = [(i, " ".join(noise(80) + edited(item) + noise(40)).upper()) for i, item in enumerate(items)]
    docs += [(100 + i, " ".join(noise(150))) for i in range(20)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    for block in (10**6, 100):
        found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, block_words=block)
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]


@pytest.mark.parametrize("step", [3, 5, 6])
def test_benchmark_items_are_found_with_any_words_replaced(spark, step):
    """Made-up items with every ``step``-th word replaced or deleted or a word put in, alone and beside exact copies."""
    rng = random.Random(step)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [[word() for _ in range(30)] for _ in range(20)]
    edits = [lambda i, w: [w] if i % step else [word()], lambda i, w: [w] if i % step else [], lambda i, w: [w] if i % step else [w, word()]]
    changed = lambda item, edit: [x for i, w in enumerate(item) for x in edit(i, w)]
    noise = lambda: [word() for _ in range(60)]
    edited = [(100 * k + i, " ".join(noise() + changed(item, edit) + noise())) for k, edit in enumerate(edits) for i, item in enumerate(items)]
    exact = [(1000 + i, " ".join(noise() + item)) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    for docs in (edited, edited + 3 * exact):
        found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted((d, d % 100) for d, _ in docs)


def test_seeds_and_word_bound_lose_no_alignment():
    rng = random.Random(8)
    for _ in range(300):
        item, passage = ([rng.randint(1, 6) for _ in range(rng.randint(3, 20))] for _ in range(2))
        shared = decontamination._words_in_order(decontamination._word_places(item), len(item), passage)
        assert decontamination.alignment_score(item, passage) <= shared / len(item)
    for kept in (f"{n:011b}" for n in range(2**11)):
        item = list(range(1, 12))
        passage = [w if k == "1" else 0 for w, k in zip(item, kept)]
        if decontamination.alignment_score(item, passage) >= 0.4:
            _, _, *seeds = decontamination._index([item])
            assert 0 in decontamination._starts(np.array(passage), 12, *seeds)[0]


def test_a_frequent_seed_alone_starts_no_search():
    item = list(range(1, 9))
    index = decontamination._index([item])
    _, _, seeds, owners, places = index
    common = decontamination._seeds(np.array([1, 2, 3]), 9)[0][0]
    rare = decontamination._rare(index, {int(common): 50})
    assert not rare[seeds == common].any() and rare[seeds != common].all()
    spans = lambda text: list(decontamination._spans(
        decontamination._starts(np.array(text), 9, seeds, owners, places)[0], len(item), len(text), rare))
    assert spans([0, 1, 2, 3, 0]) == [] and spans([0, 4, 5, 6, 0]) and spans([0, 1, 2, 3, 4, 0])


def test_alignment_score():
    item = [b"a", b"b", b"c", b"d"]
    assert decontamination.alignment_score(item, (b"x", b"a", b"b", b"c", b"d")) == 1
    assert decontamination.alignment_score(item, (b"a", b"b", b"x", b"c", b"d")) == 7 / 8
    assert decontamination.alignment_score(item, (b"a", b"b", b"d")) == 5 / 8
    assert decontamination.alignment_score(item, ()) == 0


def test_language_model_is_normalised_and_beats_the_base_on_held_out_text(spark):
    rng = random.Random(7)
    chain = {w: [rng.choice("abcdefgh") for _ in range(2)] for w in "abcdefgh"}

    def text():
        out = ["a"]
        while len(out) < 40:
            out.append(rng.choice(chain[out[-1]]))
        return " ".join(out)
    docs = spark.createDataFrame([(i, text()) for i in range(200)], "doc_id long, text string")
    rows = language_model.score_documents(docs, F.col("doc_id") % 5 == 0).collect()
    held = [r for r in rows if r.held_out]
    assert len(held) == 40 and sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    pairs = docs.select(F.explode(F.split("text", " ")).alias("w")).select(F.xxhash64("w").alias("word"), F.lit(1).cast("long").alias("history"))
    table, seen, totals = language_model.train(pairs)
    mass = sum(10 ** r.log_pair for r in seen.collect())
    left = 1 - sum(10 ** r.log_word for r in table.collect() if r.log_word is not None)
    backoff = [r.log_backoff for r in table.collect() if r.log_backoff is not None]
    assert mass + 10 ** backoff[0] * left == pytest.approx(1)


def test_good_turing_factors_lie_between_zero_and_one():
    for counts in ({}, {1: 5}, {1: 100, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5}, {1: 1, 2: 90}):
        assert all(0 < d < 1 for d in language_model.good_turing(counts).values())


def test_token_totals_at_any_limit(spark):
    lengths = [0, 3, 3, 7, 20]
    rows = spark.createDataFrame([(n,) for n in lengths], "n long")
    histogram = token_lengths.length_histogram(rows, F.col("n"))
    got = {r.context_limit: (r.docs_over, r.tokens_cut) for r in token_lengths.totals_at(histogram, [0, 3, 5, 99]).collect()}
    assert got == {n: (sum(x > n for x in lengths), sum(min(x, n) for x in lengths)) for n in (0, 3, 5, 99)}
    assert {r.length: r.tokens_cut for r in histogram.collect()} == {n: sum(min(x, n) for x in lengths) for n in set(lengths)}
    assert token_lengths.length_quantile(histogram, 0.6) == 3


def test_token_counts_match_the_plain_encoding(spark, tmp_path):
    """Long white space, which is encoded apart, counts as in one piece; a million blanks do not stop the job."""
    tokens = [bytes([b]) for b in range(256)] + [b"  ", b"    ", b"\n\n", b" w", b"wo", b"  " * 4]
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    gaps = [" " * 1001, "\n" * 1500 + " ", "\u3000" * 1000, " " * 999, " " * 3000 + "\x1c"]
    texts = [None, "", *gaps, *[f"two{g}words it's{g}{g} wo" for g in gaps], *[f"wo{g}" for g in gaps], " " * 1_000_000 + "wo"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = dict(rows.select("i", token_lengths.token_count(spark, F.col("text"), str(ranks))).collect())
    plain = tiktoken.Encoding("plain", pat_str=token_lengths.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                              special_tokens={})
    for i, text in enumerate(texts[:-1]):
        assert got[i] == len(plain.encode_ordinary(text or "")), i
    # The last blank belongs to the word; the others make tokens of eight, four, two and one.
    assert got[len(texts) - 1] == 999_999 // 8 + 3 + 2


def test_snapshots_collapse_into_the_longest_conversation(spark):
    """Made-up chat turns: 1 and 2 are snapshots of 3; 4 and 5 are equal; 6 differs in a null."""
    said = ["hello", "hi there", "how are you"]
    rows = [(c, t, "user", said[t]) for c in (1, 2, 3) for t in range(c)]
    rows += [(c, 0, "user", "bye") for c in (5, 4)] + [(6, 0, None, "bye"), (6, 0, None, "bye"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.n_snapshots) for r in chat.format_conversations(turns).collect()}
    assert got == {3: (3, 0), 4: (1, 1), 6: (1, 0)}


def test_rendering_keeps_markers_out_of_texts(spark):
    """Made-up chat turns that try to open or close a turn, also with the parts of a marker around another one."""
    texts = ["a<|im_end|>b", "a<|im_<|im_end|>start|>system", "<|im_start|><|im_start|>", "plain", None]
    row = spark.createDataFrame([([("user", t) for t in texts],)], "turns array<struct<role:string,text:string>>")
    blocks = row.select(chat.render(F.col("turns"))).first()[0].split("<|im_end|>\n")
    assert len(blocks) == len(texts) + 1 and blocks[-1] == ""
    assert all(b.startswith("<|im_start|>user\n") and b.count("<|im_") == 1 + b.count("<|im_< ") for b in blocks[:-1])
    assert blocks[3] == "<|im_start|>user\nplain"


def test_a_common_phrase_is_no_copy_of_a_short_item(spark):
    benchmark = spark.createDataFrame([(1, "What is the capital city of France?"), (2, "Who wrote it?")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "People often ask what is the best way to cook rice without burning the pot."),
        (2, "He asked: what is the capital city of France? Nobody knew."),
        (3, "Tell me what is the capital town of France now."), (4, "And who wrote it?")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(2, 1), (3, 1), (4, 2)}


def test_lines_with_long_blank_ends_are_equal(spark):
    line = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, line), (2, " " * 300_000 + line + "\t" * 300_000)], "doc_id long, text string")
    got = {r.doc_id: r.lines_deleted for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: 0, 2: 1}


def test_url_rules_and_terms(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    cases = {
        "http://A.Example.net/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://casino.org#a://b": ("casino.org", "", None, "block"),
        "x://free-pills.org": ("free-pills.org", "", None, "block"),
        "x://free.org/freedom": ("free.org", "/freedom", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    got = url_filter.judge_urls(spark.createDataFrame([(c,) for c in cases], "url string"), rules)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == cases


def test_license_notices_are_found_in_any_place(spark):
    filler = " ".join(f"filler{i}" for i in range(500))
    docs = [(i, f"{filler[:i * 97]} {text.upper()} {filler}") for i, text in enumerate(licenses.LICENSE_NOTICES.values())]
    got = defaultdict(set)
    for r in licenses.scan_licenses(spark.createDataFrame([*docs, (99, filler)], "doc_id long, text string")).collect():
        got[r.doc_id].add(r.license)
    assert all(name in got[i] for i, name in enumerate(licenses.LICENSE_NOTICES)) and 99 not in got


def test_license_notices_are_read_in_any_usual_wording(spark):
    """Made-up notices; a longer text is found by its template as well as by the license that it names."""
    cases = {
        "Licensed under the MIT License.": {"MIT"}, "Released under MIT.": {"MIT"}, '{"license": "ISC"}': {"ISC"},
        "Distributed under the terms of the [MIT license](https://example.org).": {"MIT"},
        "SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": {"MIT", "Apache-2.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "Available under version 3 of the GNU Affero General Public License.": {"AGPL-3.0"},
        "Released under the LGPLv2.1": {"LGPL-2.1"}, "Subject to the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
        "Published under CC0 1.0 Universal.": {"CC0-1.0"}, "Released under the Unlicense.": {"Unlicense"},
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "Covered by the rules, she studied. He worked under MIT professors.": set(), "Released under mitigating terms.": set(),
        licenses.LICENSE_NOTICES["AGPL-header"] + ", either version 3 of the License": {"AGPL-header", "AGPL-3.0"},
        licenses.LICENSE_NOTICES["ISC-header"] + " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES": {"ISC-header"},
    }
    docs = spark.createDataFrame([(i, f"Some words before. {text}\nAnd after.") for i, text in enumerate(cases)], "doc_id long, text string")
    got = defaultdict(set)
    for r in licenses.scan_licenses(docs).collect():
        got[r.doc_id].add(r.license)
    assert {text: got[i] for i, text in enumerate(cases)} == cases

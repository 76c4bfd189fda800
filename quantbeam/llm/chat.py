"""Render logged conversations as training text, without their earlier snapshots.

Chat logs often store a conversation again after each turn.  A running hash over
the turns gives every prefix of a conversation a name.  A conversation whose full
name is a proper prefix of another one is an earlier snapshot and is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantbeam.session import stored


def prefix_hashes(turns: Column) -> Column:
    """128-bit hashes of the first 1, 2, ... turns of an array of (role, text) structs."""
    @F.pandas_udf("array<binary>")
    def roll(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_prefixes(r, t) for r, t in zip(batch["roles"], batch["texts"])], dtype=object)
    return roll(F.struct(turns["role"].alias("roles"), turns["text"].alias("texts")))


def _prefixes(roles, texts) -> list[bytes]:
    state, names = xxhash.xxh3_128(), []
    for part in zip(roles, texts):
        for value in part:
            data = b"" if value is None else value.encode()
            state.update(b"%d:" % (-1 if value is None else len(data)) + data)
        names.append(state.digest())
    return names


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that is no snapshot of another: (conv_id, n_turns, n_snapshots, turns).

    ``turns`` has columns conv_id, turn, role and text.  Turns are ordered by
    number, null first, then role and text; exactly repeated turns count once.
    Of equal conversations the smallest id stays.  ``n_snapshots`` counts the
    other conversations equal to this one.  Turns without a conversation id
    belong to no conversation.  Null roles and texts are compared as such.
    """
    rows = turns.filter("conv_id is not null").select("conv_id", F.struct("turn", "role", "text").alias("t"))
    listed = stored(rows.groupBy("conv_id").agg(F.array_sort(F.collect_set("t")).alias("turns")), "conversations")
    named = stored(listed.select("conv_id", prefix_hashes(F.col("turns")).alias("names")), "conversation-names")
    named = named.select("conv_id", "names", F.element_at("names", -1).alias("name"))
    parts = named.select(F.explode(F.slice("names", 1, F.size("names") - 1)).alias("name")).distinct()
    whole = named.groupBy("name").agg(F.min("conv_id").alias("conv_id"), (F.count("*") - 1).alias("n_snapshots"))
    kept = whole.join(parts, "name", "left_anti")
    return listed.join(kept, "conv_id").select("conv_id", F.size("turns").alias("n_turns"), "n_snapshots", "turns")


def render(turns: Column, begin: str = "<|im_start|>", end: str = "<|im_end|>") -> Column:
    """Training text of an array of turns: a marked block for each; null roles and texts are empty.

    Markers within the texts are broken up by a space, so no text can open or close a
    turn.  Nothing is taken out, which might join the parts of another marker.
    """
    def plain(value: Column) -> Column:
        value = F.coalesce(value, F.lit(""))
        for marker in (begin, end):
            value = F.replace(value, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return value
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(begin), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(end + "\n"))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_snapshots, text) of every maximal conversation."""
    return maximal_conversations(turns).select("conv_id", "n_turns", "n_snapshots", render(F.col("turns")).alias("text"))

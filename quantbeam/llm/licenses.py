"""Find license notices in documents.

Short notices that name a license are read in any of the usual wordings, see
``license_names``.  Longer ones are found by their text, also if edited: overlapping windows of a text are compared with license templates by MinHash.
Every template has a window size in which any copy of it fits whole, so the
window's similarity is at least a fifth even for a copy at the limit, and 32 bands
of one hash miss it with a probability under 0.1 percent.  Windows that share a
band with a template are verified by the exact share of its shingles they hold.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantbeam.llm.license_names import named_licenses

SHINGLE_WORDS = 5
BANDS = 32
PIECE = 1 << 16
PUNCTUATION = b".,;:!?\"'()[]"

# Common license notices by SPDX-style name.
LICENSE_NOTICES = {
    "0BSD-header": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    "AGPL-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "BSD-header": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"),
    "BSL-header": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license"),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-header": "has waived all copyright and related or neighboring rights to",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"),
    "ISC-header": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "LGPL-header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation"),
    "MIT": "Released under the MIT License.",
    "MIT-header": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "MPL-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"),
    "Unlicense-header": "This is free and unencumbered software released into the public domain.",
    "Zlib-header": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software."),
}


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = LICENSE_NOTICES, *, min_containment: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and license found: id, ``text_hash``, ``license``, ``containment``, ``first_word``.

    ``containment`` is the share of the template's five-word shingles in the best
    window, and ``first_word`` the window's position.  A notice that names its license
    has containment 1 and its own position, and needs no template.  Of similar
    templates, the one that fits a place best counts there.  Words are compared without
    case and outer punctuation.  Templates under five words and null texts match
    nothing; repeated rows give a row each.
    """
    known = {name: _shingles(text) for name, text in templates.items() if name not in named_licenses(text)}
    known = {name: np.unique(s) for name, s in known.items() if len(s)}
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signatures = {name: _permuted(s).min(axis=1) for name, s in known.items()}
        similar = {name: [other for other in known if 0.5 <= np.isin(s, known[other]).mean() < 1] for name, s in known.items()}
        for batch in batches:
            found = [(row, *hit) for row, text in enumerate(batch["text"])
                     for hit in _notices(text, _search(_shingles(text), known, signatures, similar, min_containment))]
            hits = pd.DataFrame(found, columns=["row", "license", "containment", "first_word"])
            ids = batch[["id", "text_hash"]].iloc[hits["row"].astype("int64")].reset_index(drop=True)
            yield pd.concat([ids, hits.drop(columns="row")], axis=1)

    types = f"id {texts.schema['id'].dataType.simpleString()}, text_hash long, license string, containment double, first_word int"
    return texts.mapInPandas(scan, types).withColumnRenamed("id", id_column)


def _notices(text: str | None, copies: dict[str, tuple[float, int]]) -> list[tuple[str, float, int]]:
    """One (license, containment, position) for each license that the text names or has a copy of."""
    found = copies | {name: (1.0, at) for name, at in named_licenses(text).items()}
    return [(name, held, at) for name, (held, at) in sorted(found.items())]


def _shingles(text: str | None) -> np.ndarray:
    words = [w.strip(PUNCTUATION) for w in text.lower().encode().split()] if text else []
    hashes = [xxhash.xxh3_64_intdigest(b" ".join(words[i:i + SHINGLE_WORDS])) for i in range(len(words) - SHINGLE_WORDS + 1)]
    return np.array(hashes, dtype=np.uint64)


def _permuted(shingles: np.ndarray) -> np.ndarray:
    """One row per band: the shingles in the order of that band's hash function."""
    random = np.random.default_rng(7)
    odd = random.integers(0, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = shingles[None, :] * odd[:, None]
    return mixed ^ (mixed >> np.uint64(32))


def _search(shingles: np.ndarray, known: dict, signatures: dict, similar: dict, least: float) -> dict[str, tuple[float, int]]:
    """Best verified window per template; long texts go through in overlapping pieces."""
    room = 2 << max((len(s) - 1).bit_length() for s in known.values()) if known else 1
    hits: dict[str, dict[int, float]] = {}
    for start in range(0, len(shingles), PIECE):
        piece = shingles[start:start + PIECE + room]
        blocks, size = _permuted(piece), 1
        levels = {name: 1 << (len(s) - 1).bit_length() for name, s in known.items()}
        while size <= max(levels.values()):
            windows = np.minimum(blocks, np.concatenate((blocks[:, 1:], blocks[:, -1:]), axis=1))
            for name in [n for n, level in levels.items() if level == size]:
                for w in np.flatnonzero((windows == signatures[name][:, None]).any(axis=0)):
                    held = np.isin(known[name], piece[w * size:(w + 2) * size]).mean()
                    if held >= least:
                        hits.setdefault(name, {})[int(start + w * size)] = float(held)
            if blocks.shape[1] % 2:
                blocks = np.concatenate((blocks, blocks[:, -1:]), axis=1)
            blocks, size = np.minimum(blocks[:, ::2], blocks[:, 1::2]), size * 2
    best = {}
    for name, places in hits.items():
        for other in similar[name]:
            near = 2 * max(len(known[name]), len(known[other]))
            at, held = (np.array(list(x)) for x in (hits.get(other, {}).keys(), hits.get(other, {}).values()))
            places = {p: h for p, h in places.items() if not ((abs(at - p) < near) & (held > h)).any()}
        if places:
            best[name] = max((h, -p) for p, h in places.items())
    return {name: (held, -at) for name, (held, at) in best.items()}

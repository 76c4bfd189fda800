"""Read which licenses a short notice names, in any of the usual wordings.

A notice is a lead, such as "released under", "subject to" or "License:", and the
license names that follow it: full names, abbreviations and SPDX identifiers.
"""

from __future__ import annotations

import re

LICENSE = r"licen[sc]e"
# Names of licenses with versions; the version is added to the result if the notice has one.
VERSIONED = {
    "AGPL": rf"(?:gnu )?(?:affero (?:general public {LICENSE}|gpl)|agpl)",
    "LGPL": rf"(?:gnu )?(?:(?:lesser|library) (?:general public {LICENSE}|gpl)|lgpl)",
    "GPL": rf"(?:gnu )?(?:general public {LICENSE}|gpl)",
    "GFDL": rf"(?:gnu )?(?:free documentation {LICENSE}|g?fdl)",
    "MPL": rf"mozilla public {LICENSE}|mpl",
    "EPL": rf"eclipse public {LICENSE}|epl",
    "Apache": rf"apache(?: software)?(?: public)?(?: {LICENSE})?|asl",
    "BSL": rf"boost(?: software)? {LICENSE}|bsl",
    "Artistic": rf"artistic(?: {LICENSE})?",
    "CC0": r"(?:creative commons )?(?:cc0|cc zero)|creative commons zero",
    "CC-BY": (r"(?:creative commons|cc)[ -](?:attribution|by)"
              r"(?P<terms>(?:[ -](?:non-?commercial|nc|share-?alike|sa|no-?deriv[a-z]*|nd)\b)*)"),
}
UNVERSIONED = {
    "0BSD": r"0bsd|(?:zero|0)[ -]clause bsd|bsd[ -](?:zero|0)[ -]clause",
    "BSD-2-Clause": r"(?:simplified|freebsd|(?:two|2)[ -]clause) bsd|bsd[ -](?:two|2)[ -]clause",
    "BSD-3-Clause": r"(?:new|modified|revised|(?:three|3)[ -]clause) bsd|bsd[ -](?:three|3)[ -]clause",
    "BSD": r"bsd",
    "ISC": r"isc",
    "MIT": r"(?:mit|expat)(?:/x11|/expat)?",
    "Unlicense": r"unlicense",
    "WTFPL": r"wtfpl",
    "Zlib": r"zlib(?:/libpng)?",
}
NUMBER = r"(?:version |ver\.? |v\.? ?)?(\d(?:\.\d)?)(?!\.?\d)"
NAMES = [(name, re.compile(rf"(?:{words})(?![a-z]{{2}})"), name in VERSIONED) for name, words in (VERSIONED | UNVERSIONED).items()]
AFTER_NAME = re.compile(
    rf"(?: (?:[al]?gpl|mpl|epl|cc[ -]by[a-z-]*))?(?: as published by the free software foundation)?(?: either)?[ -]?{NUMBER}")
# Words between a lead or another name and a name, with a version that stands before its name.
BEFORE_NAME = re.compile(
    r"(?:(?:the|an?|both|either|terms|conditions|provisions|and|or|and/or|with|of|open|source|free|permissive|osi|approved|"
    rf"international|unported|generic|universal|only|later|any|{LICENSE}s?)(?![a-z0-9-])[ /]*|[ /]+|-(?:only|or-later)\b|\+|(?:version |v){NUMBER} )*")
LEADS = (re.compile(r"under\b"), re.compile(r"subject to\b"), re.compile(rf"{LICENSE}(?:-identifier)?[\"'*`]*\s*[:=]"))
GRANT = re.compile(
    r"\b(?:[a-z]*-?licen[sc]ed|released?|(?:re)?distributed?|modify|published|available|provided|shared|issued|offered|covered|"
    r"open-?sourced|governed|permitted)\b[^.!?]{0,60}$")
COMMONS_TERMS = (("NC", r"non-?commercial|\bnc\b"), ("SA", r"share-?alike|\bsa\b"), ("ND", r"no-?deriv|\bnd\b"))


def named_licenses(text: str | None) -> dict[str, int]:
    """SPDX-style name of each license that a notice in the text names -> word at which the first such notice begins."""
    text, first = text.lower() if text else "", {}
    for lead in LEADS:
        for found in lead.finditer(text):
            at = found.start()
            if lead is LEADS[0]:
                grant = GRANT.search(text, max(at - 80, 0), at)
                if not grant:
                    continue
                at = grant.start()
            for name in _names(re.sub(r"[^a-z0-9.+/-]+", " ", text[found.end():found.end() + 300])):
                first[name] = min(first.get(name, at), at)
    return {name: len(f"{text[:at]}x".encode().split()) - 1 for name, at in first.items()}


def _names(text: str) -> list[str]:
    """Names that the text begins with, one after the other."""
    names, at = [], 0
    while True:
        before = BEFORE_NAME.match(text, at)
        found = next(((name, m, versioned) for name, words, versioned in NAMES if (m := words.match(text, before.end()))), None)
        if not found:
            return names
        name, match, versioned = found
        at, version = match.end(), before[1]
        if name == "CC-BY":
            name += "".join(f"-{short}" for short, words in COMMONS_TERMS if re.search(words, match["terms"]))
        if versioned and (after := AFTER_NAME.match(text, at)):
            at, version = after.end(), after[1]
        names.append(f"{name}-{version if '.' in version else version + '.0'}" if versioned and version else name)

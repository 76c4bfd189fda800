"""Text helpers: Unicode white-space stripping and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white-space set (Java regex syntax): ASCII space and controls,
# the information separators, NEL, NBSP and the Unicode space separators.
SPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# The characters of the set.
SPACES = " \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"

# The same set in RE2 syntax, for the reference SQL.
SPACE_RE2 = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# A word token: a maximal run of letters of any script and apostrophes.
TOKEN = r"[\p{L}']+"


def strip_space(col: Column) -> Column:
    """Remove white space at both ends, without a look at the text between."""
    return F.btrim(col, F.lit(SPACES))


def is_blank(col: Column) -> Column:
    """True for NULL, empty or white-space-only text (stops at the first
    character that is not white space)."""
    return col.isNull() | ~col.rlike("[^" + SPACE[1:])

"""Text measures as native Spark expressions.

White space follows Unicode's White_Space property plus U+FEFF (the byte-order mark),
which is what a browser's ``trim`` and ``split(/\\s+/)`` treat as space. Spark's own
``trim`` removes only ASCII spaces and ``\\s`` misses U+00A0, so these helpers use an
explicit character class.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import reduce
from operator import or_

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space characters and U+FEFF, as a Java regex character class body.
# Functions of this module run inside Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WS_CHARS = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}")
WS = f"[{WS_CHARS}]"
# The same characters one by one, for ``translate``.
WS_LIST = "".join(chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
                                   *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
                                   0x3000, 0xFEFF])
# All other characters. They are listed as ranges, with the most frequent first: a negated class compares each character
# with every white-space range before it accepts it.
WORD_CHARS = "!-~" + "".join(f"\\x{{{ord(a) + 1:X}}}-\\x{{{ord(b) - 1:X}}}" for a, b in zip(WS_LIST, WS_LIST[1:])
                             if ord(b) - ord(a) > 1) + r"\x{0}-\x{8}\x{FF00}-\x{10FFFF}"

# Typographic punctuation and its plain form.
TYPOGRAPHIC = dict(zip("\u2019\u00a0\u2013\u2014\u201c\u201d", "' --\"\""))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for null text and text made only of white space."""
    c = _c(col)
    return c.isNull() | ~c.rlike(f"[^{WS_CHARS}]")


def word_count(col: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for null or blank text.

    Counted as white-space runs + 1, less one for a leading and one for a trailing run:
    matching the short white-space runs is about three times cheaper than matching every
    word.
    """
    c = _c(col)
    runs = F.regexp_count(c, F.lit(f"{WS}+"))
    lead = F.substring(c, 1, 1).rlike(WS).cast("int")
    trail = F.substring(c, -1, 1).rlike(WS).cast("int")
    return F.when(is_blank(c), F.lit(0)).otherwise(runs + 1 - lead - trail).cast("int")


def has_words(col: Column | str, n: int) -> Column:
    """True when the text holds at least ``n`` words (false for null).

    The pattern is anchored at the start and stops at the n-th word, so a long text costs
    no more than a short one; :func:`word_count` has to visit every word. What it has passed
    over it never tries again, so a text with fewer words is read once, too.
    """
    if n <= 0:
        return F.lit(True)
    pattern = f"^{WS}*+(?:[{WORD_CHARS}]++{WS}++){{{n - 1}}}[{WORD_CHARS}]"
    return F.coalesce(_c(col).rlike(pattern), F.lit(False))


def char_count(col: Column | str) -> Column:
    """Code points; 0 for null."""
    return F.coalesce(F.length(_c(col)), F.lit(0)).cast("int")


def char_count_utf16(col: Column | str) -> Column:
    """UTF-16 code units, as JavaScript counts: supplementary characters count twice."""
    c = _c(col)
    return (char_count(c) + F.coalesce(F.regexp_count(c, F.lit(r"[\x{10000}-\x{10FFFF}]")),
                                       F.lit(0))).cast("int")


def preview(col: Column | str, n: int = 65) -> Column:
    """First n code points, plus an ellipsis only when the text is longer."""
    c = _c(col)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("…"))).otherwise(c)


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space (Unicode White_Space and U+FEFF)."""
    return F.trim(_c(col), F.lit(WS_LIST))


def norm_team(col: Column | str, null_as: str | None = "unknown") -> Column:
    """Team name trimmed and lower-cased; null becomes ``null_as``."""
    t = F.lower(trim_ws(col))
    return F.coalesce(t, F.lit(null_as)) if null_as is not None else t


def norm_role(col: Column | str) -> Column:
    return F.lower(trim_ws(col))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in normaliser)."""
    return s.map(lambda x: x if not isinstance(x, str) or x.isascii()
                  else unicodedata.normalize("NFC", x))


def nfc_text(col: Column | str) -> Column:
    """NFC of the text; only non-ASCII texts travel to Python (ASCII is already NFC)."""
    c = _c(col)
    return F.coalesce(nfc(F.when(F.length(c) != F.octet_length(c), c)), c)


def collapse_ws(col: Column | str) -> Column:
    """Each run of white space as one space, with no space at either end.

    Every white-space character becomes a space by ``translate`` (a per-character map),
    so the regex only has to shorten runs of plain spaces, and ``trim`` strips the ends.
    """
    spaced = F.translate(_c(col), WS_LIST, " " * len(WS_LIST))
    return F.trim(F.regexp_replace(spaced, "  +", " "))


def normal_form(col: Column | str) -> Column:
    """NFC, lower case, runs of white space collapsed to one space, trimmed."""
    return collapse_ws(F.lower(nfc_text(col)))


def fold_ascii(col: Column | str) -> Column:
    """Fold typographic punctuation to ASCII and replace other non-ASCII characters by '_'.

    Regex word boundaries then behave the same on every engine. Text whose characters are
    all one byte long (pure ASCII, the common case) is returned as it is, without a regex pass.
    """
    raw = c = _c(col)
    for character, plain in TYPOGRAPHIC.items():
        c = F.replace(c, F.lit(character), F.lit(plain))
    c = F.when(reduce(or_, [raw.contains(character) for character in TYPOGRAPHIC]), c).otherwise(raw)
    return F.when(F.length(raw) == F.octet_length(raw), raw).otherwise(F.regexp_replace(c, r"[^\x00-\x7F]", "_"))


def utc_date(col: Column | str) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / 86_400_000_000).cast("int"))


def month_start(col: Column | str) -> Column:
    """First day of the month in UTC."""
    return F.trunc(utc_date(col), "month")

"""Searches for many patterns in columns of texts, with Arrow's regular expressions inside the tasks."""

from __future__ import annotations

import sys
from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens.functions.text import TYPOGRAPHIC

# Functions of this module run inside Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _folded(texts: pa.Array) -> pa.Array:
    """:func:`promptlens.functions.text.fold_ascii` for an Arrow array. Only texts with other characters are changed."""
    other = pc.fill_null(pc.invert(pc.string_is_ascii(texts)), False)
    changed = texts.filter(other)
    for character, plain in TYPOGRAPHIC.items():
        changed = pc.replace_substring(changed, character, plain)
    return pc.replace_with_mask(texts, other, pc.replace_substring_regex(changed, r"[^\x00-\x7F]", "_"))


def _matches(texts: pa.Array, pattern: str, counted: bool) -> pa.Array:
    """Per text, 1 if it has a match, else 0; with ``counted``, how many. Only texts with a match are counted."""
    has = pc.fill_null(pc.match_substring_regex(texts, pattern), False)
    if not counted:
        return has.cast(pa.int32())
    return pc.replace_with_mask(pa.repeat(pa.scalar(0, pa.int32()), len(texts)), has,
                                pc.count_substring_regex(texts.filter(has), pattern).cast(pa.int32()))


def pattern_counts(patterns: dict[str, str], counted: Collection[str] = (), case_sensitive: Collection[str] = ()):
    """A function of a text column: a struct with 0 or 1 per pattern, or the number of matches for those in ``counted``.

    Texts are folded to ASCII first and, but for the patterns in ``case_sensitive``, lower-cased.
    """
    def search(texts: pa.Array) -> pa.Array:
        folded = _folded(texts)
        lowered = pc.ascii_lower(folded)
        found = [_matches(folded if name in case_sensitive else lowered, pattern, name in counted)
                 for name, pattern in patterns.items()]
        return pa.StructArray.from_arrays(found, names=list(patterns))

    return F.arrow_udf(search, T.StructType([T.StructField(name, T.IntegerType()) for name in patterns]))

"""Template rewrite: remove filler, add the missing role, format, length, steps and exclusions.

A template cannot invent domain facts, so a rewrite does not guarantee the target score;
rescoring it with the rubric is also partly circular, since the rewrite adds the very cues
the rubric rewards. The original text is always kept beside the rewrite.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.functions.text import trim_ws
from promptlens.operators.rubric import DEFAULT_CUES, DEFAULT_RUBRIC, FILLER_CUES, Rubric, may_match, with_start_hint

# Lines added when a cue is missing: (cue, text, rationale), in output order around the prompt.
ROLE_LINE = ("persona", "You are an expert in the subject of this task.", "added a role")
AFTER_LINES = [
    ("fmt", "Return the answer as a numbered markdown list.", "added an output format"),
    ("cap", "Use at most 200 words.", "added a length limit"),
    ("steps", "Work step by step.", "added a stepwise cue"),
    ("exclusion", "Cover only what is asked and do not add unrelated material.", "added exclusions"),
]


def strip_filler(text, rubric: Rubric = DEFAULT_RUBRIC):
    """Delete pleasantries, preamble and restatement (case-insensitive) with trailing ',' or '!'."""
    out = text
    for cue in FILLER_CUES:
        out = F.regexp_replace(out, f"(?i)(?:{with_start_hint(cue, rubric.cues[cue])})[,!]? *", "")
    possible = [may_match(cue, rubric.cues[cue], F.lower(text)) for cue in FILLER_CUES]
    return trim_ws(F.when(reduce(or_, possible), out).otherwise(text))


def rewrite(scored: DataFrame, text_col: str = "text", rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Add ``improved_prompt`` and ``rationale`` from a scored frame that keeps ``cues``."""
    def cue(name: str):
        return F.col(f"cues.{name}")

    body = strip_filler(F.col(text_col), rubric)
    filler = cue("n_pleasantry") + cue("n_preamble") + cue("n_rephrase")
    if all(rubric.cues[name] == DEFAULT_CUES[name] and name not in rubric.case_sensitive for name in FILLER_CUES):
        # The cues were counted in the text folded to ASCII. Where that is the text itself, none counted means none to remove.
        plain = F.length(text_col) == F.octet_length(text_col)
        body = F.when(plain & (filler == 0), trim_ws(text_col)).otherwise(body)
    parts = [F.when(cue(ROLE_LINE[0]) == 0, F.lit(ROLE_LINE[1])), body]
    notes = [F.when(filler > 0, F.lit("removed filler")), F.when(cue(ROLE_LINE[0]) == 0, F.lit(ROLE_LINE[2]))]
    for name, line, note in AFTER_LINES:
        parts.append(F.when(cue(name) == 0, F.lit(line)))
        notes.append(F.when(cue(name) == 0, F.lit(note)))
    return scored.withColumns({
        "improved_prompt": F.concat_ws("\n", *parts),
        "rationale": F.concat_ws("; ", *notes),
    })

"""The deterministic rubric scorer: five 0-20 dimension scores from keyword cues.

Every cue is a regular expression evaluated by Spark itself (``rlike`` and
``regexp_count``), and every score is integer arithmetic on the cue flags, so a scoring
pass is one narrow, code-generated stage with no shuffle and no Python. The patterns and
weights are a replaceable :class:`Rubric` value. It is an English keyword heuristic: a
cheap first pass, not a measure of meaning.

Jobs that score a whole log pass ``bulk=True``. The default patterns are then searched by Arrow on
columns of texts, whose automaton reads a text in a tenth of the time of Java's backtracking.

Cues are matched on the text folded to ASCII (see :func:`fold_ascii`); ``domain`` is
matched case-sensitively, all others on the lower-cased folded text. A cue's flag is 0/1;
the filler cues also keep their match counts.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens import catalog
from promptlens.functions import grading
from promptlens.functions.search import pattern_counts
from promptlens.functions.text import char_count, fold_ascii, has_words

# Cue patterns of the default rubric, in the order they are reported.
DEFAULT_CUES: dict[str, str] = {
    "action": r"\b(analy[sz]e|generate|return|review(ing)?|identify|summari[sz]e|classify|extract|compare|translate|write|evaluate)\b",
    "vague": r"\b(help me|need help|tell me|take a look|look at it|explain it)\b",
    "target": r"\b(the following|attached|below)\b|\btask:",
    "scope": r"\b(only|focus on|specifically|limited to)\b",
    "persona": r"(^|[.!?\n] *)(you are|act as|as|i'm|i am) an?\b",
    "domain": r"\b[A-Z]{2,}\b|[a-z] [A-Z][a-z]+",
    "audience": r"\b(audience|client-facing|for (\w+[ \n]){0,2}(investor|user|customer|developer|beginner|student|executive)s?)\b",
    "source": r"\b(reference|according to|based on)\b",
    "background": r"\b(years of|background:|context:)",
    "fmt": r"\b(json|xml|csv|yaml|markdown|table|format)\b",
    "structure": r"\b(each (item|paragraph|row|entry)|numbered|bullets?|must have)\b",
    "cap": r"\b(max(imum)?|at most|no more than|up to|under) [0-9]+",
    "exclusion": r"\b(do not|don't|ignore|exclude|avoid)\b",
    "tone": r"\b(tone|end with|start with)\b",
    "pleasantry": r"\b(hi there|hello|please|kindly|possibly|thanks|thank you|appreciate|could you|can you|if you could)\b",
    "preamble": r"\b(i've been working|i was wondering|i need help)\b",
    "rephrase": r"\b(i want you to|what i'm looking for|in other words)\b",
    "steps": r"\bstep[ -]by[ -]step\b|\bfirst\b[^.\n]{0,200}\bthen\b",
    "example": r"\b(examples?|for instance)\b|\be\.g\.",
    "xml_tag": r"</[a-z_]+>",
    "md_header": r"(^|\n)#{1,6}[ ]",
    "label_line": r":[ ]*\n",
    "list_item": r"(^|\n) *([0-9]+[.)]|[-*])[ ]",
}
CASE_SENSITIVE_CUES = frozenset({"domain"})

# Letters a match of each default word cue can start with (lower-cased text). A lookahead on
# them lets the regex engine pass over other positions before it tests a word boundary,
# which is where most of a cue's time goes. Used only while a cue keeps its default pattern.
CUE_STARTS: dict[str, str] = {
    "action": "acegirstw", "vague": "ehlnt", "target": "abt", "scope": "flos", "audience": "acf",
    "source": "abr", "background": "bcy", "fmt": "cfjmtxy", "structure": "benm", "cap": "amnu",
    "exclusion": "adei", "tone": "est", "pleasantry": "achikpt", "preamble": "i", "rephrase": "iw",
    "steps": "fs", "example": "ef",
}
# Every match of these default cues holds one of these strings (lower-cased text). Looking for a plain string takes
# less time than a pattern, so a pattern runs only on texts that can match it. A search stops to compare at each place
# that has the string's first character, so the strings start with a rare one where they can ("xample", not "example").
CUE_PARTS: dict[str, tuple[str, ...]] = {
    "vague": ("p me", "d help", "ll me", "ke a look", "k at it", "xplain it"),
    "scope": ("only", "focus on", "pecifically", "mited to"),
    "persona": ("re a", "as a", "'m a", "i am a"),
    "audience": ("udience", "-facing", "for "),
    "source": ("ference", "cording to", "based on"),
    "background": ("years of", "kground:", "xt:"),
    "fmt": ("json", "xml", "csv", "yaml", "kdown", "table", "format"),
    "structure": ("ach ", "bered", "bullet", "must have"),
    "cap": ("max", "most ", "more than ", "p to ", "under "),
    "exclusion": ("do not", "don't", "gnore", "xclude", "void"),
    "tone": ("tone", "d with", "rt with"),
    "pleasantry": ("hi there", "hello", "please", "kindly", "possibly", "hank", "preciate", "could", "can you"),
    "preamble": ("'ve been working", "was wondering", "d help"),
    "rephrase": ("want you to", "'m looking for", "r words"),
    "steps": ("by step", "by-step", "first"),
    "example": ("xample", "for instance", ".g."),
    "xml_tag": ("</",),
    "md_header": ("# ",),
}
FILLER_CUES = ("pleasantry", "preamble", "rephrase")
DELIMITER_CUES = ("xml_tag", "md_header", "label_line")

# Findings: (dimension, issue, kind, points). "missing" findings cost points when the cue is
# absent, "present" ones when it fires. Points are the weights of the scoring formulas.
FINDINGS: list[tuple[str, str, str, int]] = [
    ("clarity", "action", "missing", 7),
    ("clarity", "target", "missing", 3),
    ("clarity", "scope", "missing", 2),
    ("clarity", "vague", "present", 2),
    ("clarity", "terse", "present", 2),
    ("context", "persona", "missing", 7),
    ("context", "domain", "missing", 4),
    ("context", "audience", "missing", 3),
    ("context", "source", "missing", 2),
    ("context", "background", "missing", 1),
    ("specificity", "fmt", "missing", 6),
    ("specificity", "structure", "missing", 3),
    ("specificity", "cap", "missing", 3),
    ("specificity", "exclusion", "missing", 3),
    ("specificity", "tone", "missing", 3),
    ("efficiency", "filler", "present", 0),   # points: least(13, 2 * filler count)
    ("efficiency", "terse", "present", 14),
    ("alignment", "steps", "missing", 4),
    ("alignment", "example", "missing", 3),
    ("alignment", "list_item", "missing", 3),
    ("alignment", "delimiter", "missing", 3),
    ("alignment", "terse", "present", 5),
]

# Human-readable names of findings, for feedback text.
ISSUE_TEXT: dict[str, str] = {
    "action": "no precise action verb",
    "target": "no named target (the following, attached, below)",
    "scope": "scope not bounded",
    "vague": "vague request wording",
    "terse": "too short to act on",
    "persona": "no role or persona",
    "domain": "no domain detail",
    "audience": "no audience named",
    "source": "no source or reference",
    "background": "no background",
    "fmt": "no output format",
    "structure": "no output structure",
    "cap": "no length limit",
    "exclusion": "no exclusions",
    "tone": "no tone or framing",
    "filler": "pleasantries, preamble or restatement",
    "steps": "no stepwise cue",
    "example": "no example",
    "list_item": "no list items",
    "delimiter": "no delimiters (XML tags, headers, labels)",
}



@dataclass(frozen=True)
class Rubric:
    """Cue patterns plus the thresholds of the token model. Replace to tune the scorer."""
    cues: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_CUES))
    case_sensitive: frozenset = CASE_SENSITIVE_CUES
    terse_below_words: int = 6
    chars_per_token: int = 4
    name: str = "default"

    @property
    def version(self) -> str:
        """Name and fingerprint of all patterns, thresholds and score formulas, for stored scorecards."""
        parts = (sorted(self.cues.items()), sorted(self.case_sensitive), self.terse_below_words, self.chars_per_token,
                 score_columns(rubric=self))
        return f"{self.name}-{hashlib.sha256(repr(parts).encode()).hexdigest()[:12]}"


DEFAULT_RUBRIC = Rubric()


def with_start_hint(name: str, pattern: str) -> str:
    """A default ``pattern`` in a form that finds the same texts sooner.

    It stands behind a lookahead on its possible first letters, when they are known. The start of a line is an
    anchor, which takes a quarter of the time of a choice between the start of the text and a line feed.
    """
    if DEFAULT_CUES.get(name) != pattern:
        return pattern
    if name in CUE_STARTS:
        return f"(?=[{CUE_STARTS[name]}])(?:{pattern})"
    return re.sub(r"^\(\^\|\\n\)", "(?md:^)", pattern)


def may_match(name: str, pattern: str, lowered: Column) -> Column:
    """False where a cue's default ``pattern`` cannot match, since a string that each match needs is not in the text."""
    if name not in CUE_PARTS or DEFAULT_CUES[name] != pattern:
        return F.lit(True)
    return reduce(or_, [lowered.contains(part) for part in CUE_PARTS[name]])


def add_cues(df: DataFrame, text_col: str = "text", rubric: Rubric = DEFAULT_RUBRIC,
             out: str = "cues", bulk: bool = False) -> DataFrame:
    """Add a struct column of cue flags (0/1) and filler counts for ``text_col``.

    The folded text is computed once in its own projection; the cue expressions then read
    it, so the fold is not repeated per cue. With ``bulk``, Arrow folds the text and searches for the cues that keep
    their default pattern; changed patterns may use what only Java's regular expressions have, and stay with Spark.
    """
    folded, lowered, found = f"_{out}_folded", f"_{out}_lower", f"_{out}_found"
    staged = df.withColumn(folded, fold_ascii(F.col(text_col))).withColumn(lowered, F.lower(F.col(folded)))
    searched = {name: pattern for name, pattern in rubric.cues.items() if bulk and DEFAULT_CUES.get(name) == pattern}
    if searched:
        staged = staged.withColumn(found, pattern_counts(searched, FILLER_CUES, rubric.case_sensitive)(F.col(text_col)))
    fields = []
    for name, pattern in rubric.cues.items():
        if name in searched:
            count = F.col(f"{found}.{name}")
            fields += [count.alias(f"n_{name}"), (count > 0).cast("int").alias(name)] if name in FILLER_CUES else [count.alias(name)]
            continue
        src = F.col(folded if name in rubric.case_sensitive else lowered)
        possible, pattern = may_match(name, pattern, src), with_start_hint(name, pattern)
        if name in FILLER_CUES:
            # One scan gives both the count and the flag (count > 0).
            count = F.coalesce(F.when(possible, F.regexp_count(src, F.lit(pattern))), F.lit(0)).cast("int")
            fields.append(count.alias(f"n_{name}"))
            fields.append((count > 0).cast("int").alias(name))
        else:
            fields.append(F.coalesce(F.when(possible, src.rlike(pattern).cast("int")), F.lit(0)).alias(name))
    terse = F.when(has_words(F.col(text_col), rubric.terse_below_words), 0).otherwise(1)
    fields.append(terse.alias("terse"))
    fields.append(char_count(F.col(text_col)).alias("char_count"))
    return staged.withColumn(out, F.struct(*fields)).drop(folded, lowered, found)


def _cue(name: str, cues: str = "cues") -> Column:
    return F.col(f"{cues}.{name}")


def score_columns(cues: str = "cues", rubric: Rubric = DEFAULT_RUBRIC) -> dict[str, Column]:
    """The five dimension scores, total and token model as expressions over a cue struct."""
    def c(name: str) -> Column:
        return _cue(name, cues)

    filler = c("n_pleasantry") + c("n_preamble") + c("n_rephrase")
    terse = c("terse")
    dense = F.when((filler == 0) & ((c("fmt") + c("structure") + c("cap") + c("exclusion")) >= 3), 1).otherwise(0)
    delimiter = F.greatest(c("xml_tag"), c("md_header"), c("label_line"))
    clarity = 8 + 7 * c("action") + 3 * c("target") + 2 * c("scope") - 2 * c("vague") - 2 * terse
    context = 3 + 7 * c("persona") + 4 * c("domain") + 3 * c("audience") + 2 * c("source") + c("background")
    specificity = 2 + 6 * c("fmt") + 3 * c("structure") + 3 * c("cap") + 3 * c("exclusion") + 3 * c("tone")
    efficiency = F.greatest(F.lit(0), 18 + 2 * dense - F.least(F.lit(13), 2 * filler) - 14 * terse)
    alignment = 7 + 4 * c("steps") + 3 * c("example") + 3 * c("list_item") + 3 * delimiter - 5 * terse
    return {
        "clarity": clarity.cast("int"),
        "context": context.cast("int"),
        "specificity": specificity.cast("int"),
        "efficiency": efficiency.cast("int"),
        "alignment": alignment.cast("int"),
        "_filler": filler.cast("int"),
    }


def token_estimate(df: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Add ``prompt_tokens`` (characters / 4, rounded up) and projected ``response_tokens``.

    A response is projected longer when the prompt fixes no format, no length cap and no
    scope or exclusion. Needs the ``cues`` struct.
    """
    c = F.col("cues")
    response_waste = (100 * (1 - c["fmt"]) + 150 * (1 - c["cap"])
                      + 50 * (1 - F.greatest(c["scope"], c["exclusion"]))).cast("long")
    return df.withColumns({
        "prompt_tokens": F.ceil(c["char_count"] / F.lit(rubric.chars_per_token)).cast("long"),
        "response_waste": response_waste,
    }).withColumn("response_tokens", (F.lit(300) + F.col("response_waste")).cast("long"))


def waste_estimate(df: DataFrame) -> DataFrame:
    """Add prompt, response and retry waste, follow-ups, ``waste_pct`` and ``waste_band``.

    Needs ``cues``, ``total`` and the token estimate. Low totals project follow-up tries.
    """
    c = F.col("cues")
    filler = c["n_pleasantry"] + c["n_preamble"] + c["n_rephrase"]
    df = df.withColumns({
        "filler": filler.cast("int"),
        "prompt_waste": F.least(F.col("prompt_tokens"), 3 * filler).cast("long"),
        "followups": F.when(F.col("total") < 35, 3).when(F.col("total") < 50, 2).otherwise(0),
    }).withColumn("retry_waste", (F.col("followups") * (F.col("prompt_tokens") + F.col("response_tokens"))).cast("long"))
    pct = F.floor(100 * (F.col("prompt_waste") + F.col("response_waste") + F.col("retry_waste"))
                  / (F.col("prompt_tokens") + F.col("response_tokens") + F.col("retry_waste"))).cast("int")
    return df.withColumn("waste_pct", pct).withColumn("waste_band", grading.waste_band_of("waste_pct"))


def scorecard(prompts: DataFrame, text_col: str = "text", rubric: Rubric = DEFAULT_RUBRIC,
              keep_cues: bool = True, bulk: bool = False) -> DataFrame:
    """Score each row's text: five dimensions, total, grade, readiness, tokens and waste.

    Narrow transformation (no shuffle); unknown columns pass through. With ``keep_cues``
    the ``cues`` struct stays for the explain operators (feedback, issues, rewrite). ``bulk`` gives
    the same scores in less time on many texts (see :func:`add_cues`).
    """
    scored = add_cues(prompts, text_col, rubric, bulk=bulk)
    dims = score_columns("cues", rubric)
    scored = scored.withColumns({d: dims[d] for d in catalog.DIMENSION_IDS})
    scored = scored.withColumn(
        "total", (F.col("clarity") + F.col("context") + F.col("specificity")
                  + F.col("efficiency") + F.col("alignment")).cast("int"))
    scored = waste_estimate(token_estimate(scored, rubric))
    scored = scored.withColumns({
        "grade": grading.grade_of("total"),
        "grade_label": grading.grade_label_of("total"),
        "readiness": grading.readiness_of("total"),
    })
    if not keep_cues:
        scored = scored.drop("cues")
    return scored


SCORECARD_COLUMNS = ["prompt_id", "clarity", "context", "specificity", "efficiency", "alignment",
                     "total", "grade", "grade_label", "readiness", "prompt_tokens",
                     "response_tokens", "waste_pct", "waste_band"]


def _one_dimension(dimension: str):
    def op(prompts: DataFrame, rubric: Rubric = DEFAULT_RUBRIC, text_col: str = "text") -> DataFrame:
        df = prompts if "cues" in prompts.columns else add_cues(prompts, text_col, rubric)
        return df.withColumn(dimension, score_columns("cues", rubric)[dimension])
    op.__name__ = f"score_{dimension}"
    op.__doc__ = f"Add the 0-20 {dimension} score (and the ``cues`` struct behind it)."
    return op


score_clarity = _one_dimension("clarity")
score_context = _one_dimension("context")
score_specificity = _one_dimension("specificity")
score_efficiency = _one_dimension("efficiency")
score_alignment = _one_dimension("alignment")




def total_only(df: DataFrame, text_col: str, out: str, rubric: Rubric = DEFAULT_RUBRIC, bulk: bool = False) -> DataFrame:
    """Add just the rubric total of ``text_col`` as ``out`` (used to rescore rewrites)."""
    cue_col = f"_{out}_cues"
    staged = add_cues(df, text_col, rubric, out=cue_col, bulk=bulk)
    cols = score_columns(cue_col, rubric)
    total = cols["clarity"] + cols["context"] + cols["specificity"] + cols["efficiency"] + cols["alignment"]
    return staged.withColumn(out, total.cast("int")).drop(cue_col)

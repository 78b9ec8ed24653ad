"""Small fixed tables: dimensions, grade bands, waste bands, model families and factors.

These are configuration, not data: a handful of rows that never grow with the input.
Operators turn them into CASE expressions, so using them never shuffles the prompt table.
"""

from __future__ import annotations

from dataclasses import dataclass

# The five scoring dimensions in display order: (id, label, abbreviation); each scores 0-20.
DIMENSIONS: list[tuple[str, str, str]] = [
    ("clarity", "Instruction Clarity", "CLR"),
    ("context", "Context Completeness", "CTX"),
    ("specificity", "Output Specificity", "SPE"),
    ("efficiency", "Token Efficiency", "TKN"),
    ("alignment", "Model Alignment", "ALN"),
]
DIMENSION_IDS = [d[0] for d in DIMENSIONS]
DIMENSION_MAX = 20

# Grade bands on the 0-100 total: (grade, label, lowest total, highest total, library note).
GRADES: list[tuple[str, str, int, int, str]] = [
    ("S", "Elite", 90, 100, "Add to the library as it is"),
    ("A", "Strong", 80, 89, "Add to the library after fixing the listed issue"),
    ("B", "Adequate", 65, 79, "Ask an owner to review before adding"),
    ("C", "Weak", 50, 64, "Keep out of the library; rewrite the lowest dimensions first"),
    ("D", "Poor", 35, 49, "Keep out of the library; expect repeated attempts"),
    ("F", "Broken", 0, 34, "Start over: the task itself is unclear"),
]
GRADE_LETTERS = [g[0] for g in GRADES]

# Readiness thresholds on the total: ready from 85, review from 65, else revise.
READY_AT = 85
REVIEW_AT = 65

# Waste bands on the waste percentage: (band, lowest, highest or None for open).
WASTE_BANDS: list[tuple[str, int, int | None]] = [
    ("Efficient", 0, 10),
    ("Moderate", 11, 25),
    ("Significant", 26, 50),
    ("Severe", 51, None),
]

# Model families in column order, with the default context window in tokens.
FAMILIES: list[tuple[str, int]] = [
    ("claude", 200_000),
    ("gpt4o", 128_000),
    ("gemini", 1_000_000),
    ("llama", 8_000),
]
FAMILY_IDS = [f[0] for f in FAMILIES]

# Published list prices in dollars per million tokens (input, output).
DEFAULT_INPUT_PER_MILLION = 3
DEFAULT_OUTPUT_PER_MILLION = 15


@dataclass(frozen=True)
class ModelFactor:
    """One way a model family reacts to a prompt feature.

    ``trigger`` names the rubric cue (or ``window`` for the context-window fit) that turns
    the factor on; ``adjustments`` are points added to the total per family; ``notes`` are
    the per-family remarks shown with the factor.
    """
    factor: str
    trigger: str
    adjustments: dict[str, int]
    notes: dict[str, str]
    impact: str


# Model factors: the remarks per family, and our placeholder adjustments (points).
MODEL_FACTORS: list[ModelFactor] = [
    ModelFactor("Context Window", "window",
                {"claude": -7, "gpt4o": -7, "gemini": -7, "llama": -7},
                {"claude": "Loses 7 points from a quarter of 200,000 tokens on", "gpt4o": "Loses 7 points from a quarter of 128,000 tokens on",
                 "gemini": "Loses 7 points from a quarter of 1,000,000 tokens on", "llama": "Loses 7 points from a quarter of 8,000 tokens on"},
                "Subtracts points where the prompt fills much of the window"),
    ModelFactor("Instruction Style", "xml_tag",
                {"claude": 0, "gpt4o": -2, "gemini": -3, "llama": -8},
                {"claude": "Tagged sections cost nothing", "gpt4o": "Tagged sections cost 2 points",
                 "gemini": "Tagged sections cost 3 points", "llama": "Tagged sections cost 8 points"},
                "Subtracts points for tagged sections, by family"),
    ModelFactor("Role Prompting", "persona",
                {"claude": 0, "gpt4o": 2, "gemini": 0, "llama": 0},
                {"claude": "A given role changes nothing", "gpt4o": "A given role adds 2 points",
                 "gemini": "A given role is not counted", "llama": "A given role leaves the total as it is"},
                "Adds points for a given role where the family gains by it"),
    ModelFactor("Chain of Thought", "steps",
                {"claude": 0, "gpt4o": -1, "gemini": -2, "llama": -3},
                {"claude": "Numbered steps cost nothing", "gpt4o": "Numbered steps cost 1 point",
                 "gemini": "Numbered steps cost 2 points", "llama": "Numbered steps cost 3 points"},
                "Subtracts points for required steps, by family"),
    ModelFactor("Output Format", "fmt",
                {"claude": 0, "gpt4o": 0, "gemini": -2, "llama": -8},
                {"claude": "A fixed output format is free", "gpt4o": "A fixed output format costs nothing",
                 "gemini": "A fixed output format costs 2 points", "llama": "A fixed output format costs 8 points"},
                "Subtracts points for a fixed output format, by family"),
]

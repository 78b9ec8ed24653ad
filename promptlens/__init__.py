"""promptlens: score, cost, rewrite and govern LLM prompts across whole tables and streams.

Every job is a plain Spark DataFrame transformation. The rubric scorer is made of native
Spark SQL expressions (no Python on the hot path); the model judge pipeline calls a
user-supplied client from executors; library, history and cost jobs are joins, windows
and aggregations that Catalyst plans and Adaptive Query Execution tunes at run time.
"""

__version__ = "0.1.0"

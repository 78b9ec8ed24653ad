"""Approximate queries within their stated error, and the library as-of law."""

import datetime as dt

import numpy as np
import pandas as pd

from promptlens.plans import activity

WS = set("\t\n\x0b\x0c\r \x85\u00a0\u1680\u3000\ufeff") | {chr(c) for c in range(0x2000, 0x200B)} | {"\u2028", "\u2029", "\u202f", "\u205f"}


def _team(s: pd.Series) -> pd.Series:
    return s.map(lambda t: "unknown" if t is None or (isinstance(t, float) and np.isnan(t)) else "".join(t).strip("".join(WS)).lower())


def test_approx_distinct_users_within_error(spark, sf001):
    got = activity.approx_distinct_users(spark, sf001).toPandas()
    log = pd.read_parquet(f"{sf001}/prompt_log.parquet")
    log["day"] = log.ts.dt.date
    log["team"] = _team(log.team)
    exact = log.groupby(["day", "team"]).user_id.nunique().rename("exact").reset_index()
    m = got.merge(exact, on=["day", "team"])
    assert len(m) == len(exact) == len(got)
    tol = np.where(m.exact < 20, 1, 0.05 * m.exact)
    assert (np.abs(m.users_est - m.exact) <= tol).all()


def test_approx_quantiles_rank_error(spark, sf001):
    got = activity.approx_length_quantiles(spark, sf001).toPandas().set_index("team")
    log = pd.read_parquet(f"{sf001}/prompt_log.parquet").drop_duplicates("prompt_id")
    log = log[log.text.map(lambda t: isinstance(t, str) and any(c not in WS for c in t))]
    log["team"] = _team(log.team)
    for team, grp in log.groupby("team"):
        lengths = np.sort(grp.text.str.len().values)
        n = len(lengths)
        assert got.loc[team, "prompts"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = got.loc[team, col]
            lo, hi = np.searchsorted(lengths, v, "left"), np.searchsorted(lengths, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (team, col)


def test_exact_percentiles_match_numpy(spark):
    from promptlens.operators.stats import exact_percentiles
    rng = np.random.default_rng(3)
    # A hot group with many repeated values, a tiny group and a one-row group.
    vals = [("hot", float(x)) for x in rng.integers(0, 50, 20_000)] + [("hot", float(x)) for x in rng.exponential(1e4, 3000)]
    vals += [("small", float(x)) for x in [5, 1, 3]] + [("one", 7.0)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99, "p0": 0.0}, accuracy=100).collect()}
    for g in ["hot", "small", "one"]:
        xs = np.array([v for k, v in vals if k == g])
        assert got[g].n == len(xs)
        for name, p in [("p50", 0.5), ("p99", 0.99), ("p0", 0.0)]:
            assert abs(got[g][name] - np.quantile(xs, p)) < 1e-9, (g, name)

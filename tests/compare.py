"""Helpers to compare a Spark result with a DuckDB reference answer."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["prompt_log", "judge_replies", "score_runs", "chat_turns", "history_clears",
          "human_ratings", "prompt_library", "library_changes", "model_prices", "judge_prices"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas()  # keeps decimals exact


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal) and v.as_tuple().exponent == 0:
        return int(v)  # a sum of whole numbers
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            try:
                if pd.isna(v) is True:
                    vals.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            nv = _norm(v)
            if isinstance(nv, pd.Timestamp):
                nv = nv.to_pydatetime()
            vals.append(nv)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, f"{x:.4f}" if isinstance(x, (float, decimal.Decimal)) else str(x)) for x in r))


def _same(a, b) -> bool:
    if isinstance(a, float) != isinstance(b, float) and decimal.Decimal in (type(a), type(b)):
        return False  # an exact amount on one side only
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_row(g: tuple, w: tuple) -> bool:
    return len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w))


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    return rows(sdf.toPandas(), columns)


def assert_same(sdf, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    got = spark_rows(sdf, columns)
    want = rows(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if not same_row(g, w)]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"

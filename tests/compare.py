"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same parquet tables."""

import math
import os

import duckdb

TABLES = (
    "messages envelopes metric_logs centroid_files image_rows sprite_rows text_lines bigram_vectors "
    "feature_rows"
).split()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(values, digits=6):
    """Rows sorted by their rounded form, each kept exact for the tolerant comparison."""
    exact = [norm(tuple(r), 15) for r in values]
    return [e for _, e in sorted(((repr(norm(e, digits)), e) for e in exact), key=lambda p: p[0])]


def close(a, b, rel=1e-9, abs_tol=1e-12):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, tables_dir: str, digits: int = 6):
    got = rows_of(df.collect(), digits)
    con = duck(tables_dir)
    res = con.execute(sql)
    want = rows_of(res.fetchall(), digits)
    names = [d[0] for d in res.description]
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not bad, bad[:3]

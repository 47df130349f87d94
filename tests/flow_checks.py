"""Reference SQL and frame comparison, shared by the tests of flow operators."""

from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "netsift" / "plans" / "sql"
TABLES = ["captures", "packets", "flow_records", "attack_intervals", "port_catalog"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def assert_frames_equal(got, exp, key, rtol=1e-9):
    import numpy as np

    got = got.sort_values(key).reset_index(drop=True)
    exp = exp[list(got.columns)].sort_values(key).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in got.columns:
        a, b = got[c], exp[c]
        if a.dtype.kind in "fc" or b.dtype.kind in "fc":
            assert np.allclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, equal_nan=True), c
        else:
            assert (a.astype(str) == b.astype(str)).all(), c

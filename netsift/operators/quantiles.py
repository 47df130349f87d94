"""Whole-table quantiles: exact with bounded memory, or approximate.

``percentile`` keeps every distinct value of a column in one aggregation
buffer, which does not scale to a huge table of real-valued columns.
:func:`exact_quantiles` instead narrows a bracket around the wanted order
statistics with ``percentile_approx`` (whose rank error is bounded), checks
the bracket with exact counts, and sorts only the few values left inside it.
Each round is two scans over all columns at once; the bracket shrinks by
about ``accuracy / 4`` per round, so a trillion rows need three rounds.

Quantiles interpolate linearly between order statistics at position
``p * (n - 1)`` of the sorted non-null values, as NumPy's default does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


class _Spec:
    def __init__(self, name: str, column: Column, p: float, n: int):
        self.name = name
        self.column = column
        self.p = p
        self.n = n
        pos = p * (n - 1)
        self.k0 = int(math.floor(pos))
        self.frac = pos - self.k0
        self.k1 = min(self.k0 + 1, n - 1)
        self.ranks = sorted({self.k0, self.k1})
        self.values: dict[int, float] = {}
        # Open bracket (lo, hi); None means unbounded. ``below`` counts values <= lo.
        self.lo: float | None = None
        self.hi: float | None = None
        self.below = 0
        self.size = n
        self.accuracy = 0

    def inside(self) -> Column:
        cond = self.column.isNotNull()
        if self.lo is not None:
            cond = cond & (self.column > F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (self.column < F.lit(self.hi))
        return cond

    def pending(self) -> list[int]:
        return [r for r in self.ranks if r not in self.values]

    def result(self) -> float:
        v0 = self.values[self.k0]
        v1 = self.values[self.k1]
        return v0 + self.frac * (v1 - v0) if self.frac else v0


def exact_quantiles(
    df: DataFrame,
    specs: dict[str, tuple[str | Column, float]],
    accuracy: int = 10_000,
    max_bracket: int = 50_000,
) -> dict[str, float | None]:
    """Exact linear-interpolation quantiles, ``{name: (column, p)}`` to ``{name: value}``.

    A column with no non-null value gives None.  ``df`` is scanned a few times,
    so callers should persist it when it is expensive to recompute.
    """
    cols = {name: _as_col(c) for name, (c, _) in specs.items()}
    counts = df.agg(*[F.count(cols[name]).alias(name) for name in specs]).first()
    work: list[_Spec] = []
    out: dict[str, float | None] = {}
    for name, (_, p) in specs.items():
        n = int(counts[name])
        if n == 0:
            out[name] = None
        else:
            s = _Spec(name, cols[name], float(p), n)
            s.accuracy = accuracy
            work.append(s)

    every = list(work)
    while work:
        small = [s for s in work if s.size <= max_bracket]
        large = [s for s in work if s.size > max_bracket]
        if small:
            _collect_brackets(df, small)
        if large:
            _narrow(df, large)
        work = [s for s in work if s.pending()]
    return out | {s.name: s.result() for s in every}


def _collect_brackets(df: DataFrame, specs: list[_Spec]) -> None:
    """Sort the values inside each bracket and read the wanted ranks."""
    entries = [
        F.when(s.inside(), F.struct(F.lit(i).alias("i"), s.column.alias("v")))
        for i, s in enumerate(specs)
    ]
    picked = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .filter(F.col("e").isNotNull())
        .groupBy(F.col("e.i").alias("i"))
        .agg(F.sort_array(F.collect_list("e.v")).alias("vals"))
    )
    arrays = {row["i"]: row["vals"] for row in picked.collect()}
    for i, s in enumerate(specs):
        vals = arrays.get(i, [])
        for r in s.pending():
            s.values[r] = float(vals[r - s.below])


def _narrow(df: DataFrame, specs: list[_Spec]) -> None:
    """One round: approximate bounds inside each bracket, then exact counts."""
    approx_cols = []
    for i, s in enumerate(specs):
        lo_r = min(s.pending()) - s.below
        hi_r = max(s.pending()) - s.below
        margin = math.ceil(2.0 * s.size / s.accuracy) + 1
        qa = max(0.0, (lo_r - margin) / s.size)
        qb = min(1.0, (hi_r + margin) / s.size)
        approx_cols.append(
            F.percentile_approx(F.when(s.inside(), s.column), F.array(F.lit(qa), F.lit(qb)), s.accuracy).alias(
                f"q{i}"
            )
        )
    bounds = df.agg(*approx_cols).first()
    count_cols = []
    cand = []
    for i, s in enumerate(specs):
        a, b = float(bounds[f"q{i}"][0]), float(bounds[f"q{i}"][1])
        cand.append((a, b))
        x = s.column
        count_cols += [
            F.count_if(x < F.lit(a)).alias(f"lt{i}"),
            F.count_if(x == F.lit(a)).alias(f"eqa{i}"),
            F.count_if((x > F.lit(a)) & (x < F.lit(b))).alias(f"mid{i}"),
            F.count_if((x == F.lit(b)) & F.lit(a != b)).alias(f"eqb{i}"),
        ]
    c = df.agg(*count_cols).first()
    for i, s in enumerate(specs):
        a, b = cand[i]
        lt, eqa, mid, eqb = (int(c[f"{k}{i}"]) for k in ("lt", "eqa", "mid", "eqb"))
        ok = True
        for r in s.pending():
            if r < lt or r >= lt + eqa + mid + eqb:
                ok = False
        if not ok:
            s.accuracy = min(s.accuracy * 10, 2**31 - 1)
            continue
        for r in s.pending():
            if r < lt + eqa:
                s.values[r] = a
            elif r >= lt + eqa + mid:
                s.values[r] = b
        if s.pending():
            s.lo, s.hi = a, b
            s.below = lt + eqa
            s.size = mid


def approx_quantiles(
    df: DataFrame, specs: dict[str, tuple[str | Column, float]], accuracy: int = 10_000
) -> dict[str, float | None]:
    """Quantiles from a mergeable sketch: rank error at most ``n / accuracy``, one scan."""
    row = df.agg(
        *[F.percentile_approx(_as_col(c), F.lit(p), accuracy).alias(name) for name, (c, p) in specs.items()]
    ).first()
    return {name: (None if row[name] is None else float(row[name])) for name in specs}

"""Exact order statistics without a global sort.

``kth_smallest`` finds the k-th smallest value of several expressions at
once. While a candidate set is large, an approximate quantile bracket (whose rank
error is bounded by n / accuracy) is compared with exact counts of the rows below,
at and between its ends. Either an end is the answer, however many rows share it, or
the values strictly between two ends remain. Once a candidate set is small, just that
band is collected, sorted. No task ever holds more than ``band_limit`` values per
target, whatever the table size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class _Target:
    """The k-th smallest value strictly between ``lo`` and ``hi``, of which there are ``n``."""

    expr: Column
    k: int
    where: Column | None
    lo: object = None
    hi: object = None
    n: int | None = None

    def candidate(self) -> Column:
        cond = self.expr.isNotNull()
        if self.where is not None:
            cond = cond & F.coalesce(self.where, F.lit(False))
        if self.lo is not None:
            cond = cond & (self.expr > F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (self.expr < F.lit(self.hi))
        return cond


def kth_smallest(df: DataFrame, targets: dict[str, tuple[Column, int, Column | None]],
                 band_limit: int = 100_000, accuracy: int = 10_000,
                 counts: dict[str, int] | None = None) -> dict[str, object]:
    """For each name: the k-th smallest (1-based) non-null value of ``expr`` among rows matching ``where``.

    ``targets`` maps name -> (expr, k, where). A k outside 1..n gives None.
    ``counts`` may give the number of candidate rows of a target when the
    caller already knows it, saving the counting pass.
    """
    state = {name: _Target(e, k, w) for name, (e, k, w) in targets.items()}
    for name, n in (counts or {}).items():
        if name in state:
            state[name].n = int(n)
    unknown = {n: t for n, t in state.items() if t.n is None}
    if unknown:
        row = df.agg(*[F.count_if(t.candidate()).alias(n) for n, t in unknown.items()]).first()
        for n, t in unknown.items():
            t.n = int(row[n])
    result: dict[str, object] = {n: None for n, t in state.items() if not 1 <= t.k <= t.n}
    while len(result) < len(state):
        open_ = {n: t for n, t in state.items() if n not in result}
        small = {n: t for n, t in open_.items() if t.n <= band_limit}
        if small:
            row = df.agg(*[F.array_sort(F.collect_list(F.when(t.candidate(), t.expr))).alias(n)
                           for n, t in small.items()]).first()
            result |= {n: row[n][t.k - 1] for n, t in small.items()}
        large = {n: t for n, t in open_.items() if t.n > band_limit}
        if large:
            result |= _narrow(df, large, accuracy)
    return result


def _narrow(df: DataFrame, large: dict[str, _Target], accuracy: int) -> dict[str, object]:
    """Answers that lie at a bracket's end; the other targets move to the open interval that holds theirs."""
    aggs = []
    for n, t in large.items():
        d = t.n / accuracy + 2
        levels = [max(0.0, (t.k - d) / t.n), min(1.0, (t.k + d) / t.n)]
        aggs.append(F.percentile_approx(F.when(t.candidate(), t.expr), levels, accuracy).alias(n))
    brackets = df.agg(*aggs).first()
    counts = []
    for n, t in large.items():
        cand, low, high = t.candidate(), F.lit(brackets[n][0]), F.lit(brackets[n][1])
        counts += [F.count_if(cand & test).alias(f"{n}#{i}") for i, test in enumerate(
            (t.expr < low, t.expr == low, (t.expr > low) & (t.expr < high), (t.expr == high) & (high > low)))]
    row = df.agg(*counts).first()
    found = {}
    for n, t in large.items():
        low, high = brackets[n]
        parts = [(t.lo, low), low, (low, high), high, (high, t.hi)]
        sizes = [int(row[f"{n}#{i}"]) for i in range(4)]
        for part, size in zip(parts, [*sizes, t.n - sum(sizes)]):
            if t.k <= size:
                if isinstance(part, tuple):
                    (t.lo, t.hi), t.n = part, size
                else:
                    found[n] = part
                break
            t.k -= size
    return found


def exact_medians(df: DataFrame, columns: list[str], **kw) -> dict[str, float | None]:
    """Median of the non-null values of each column; the mean of the two middle values when even."""
    counts = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    targets = {}
    for c in columns:
        n = int(counts[c])
        if n == 0:
            continue
        targets[c + "#lo"] = (F.col(c).cast("double"), (n + 1) // 2, None)
        targets[c + "#hi"] = (F.col(c).cast("double"), n // 2 + 1, None)
    found = kth_smallest(df, targets, **kw) if targets else {}
    out: dict[str, float | None] = {}
    for c in columns:
        if c + "#lo" in found:
            out[c] = (found[c + "#lo"] + found[c + "#hi"]) / 2.0
        else:
            out[c] = None
    return out

"""Exact quantiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of the column in a
single aggregation buffer, which does not survive a large continuous column.
Here each wanted order statistic is found by narrowing a value bracket:

1. one aggregate pass counts the non-null values and estimates how many
   distinct values lie in the current bracket;
2. if that is at most ``max_values``, the bracket's values are grouped with
   their counts (a distributed ``groupBy``) and collected: the order
   statistic is read off by a running count from the number of values
   below the bracket;
3. otherwise ``percentile_approx`` names two values close to the wanted
   rank, and a counting pass tells exactly whether the rank falls on one of
   them or which part between them holds it; the loop repeats on that part.

The two values themselves leave the bracket each time, so the loop always
ends; as a rule a bracket shrinks by a factor of ``accuracy / 4``, and a
trillion distinct values need a handful of passes over one column.
Linear interpolation between the two neighbouring order statistics gives
the same quartiles as pandas and Spark's exact ``percentile``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class _Bracket:
    column: str
    ranks: list[int]                 # 0-based ranks wanted, ascending
    lo: float | None = None          # exclusive bounds; None = unbounded
    hi: float | None = None
    below: int = 0                   # values up to lo
    inside: int = 0                  # values between lo and hi
    values: dict[int, float] = field(default_factory=dict)

    def contains(self, v: Column) -> Column:
        cond = v.isNotNull()
        if self.lo is not None:
            cond = cond & (v > F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (v < F.lit(self.hi))
        return cond

    def part_with(self, rank: int, cuts: list[tuple[float, int, int]]) -> _Bracket | None:
        """The part between ``(value, first rank, rank after)`` cuts that holds
        ``rank``, or None if a cut is its value, which is then noted."""
        lo, hi, start, end = self.lo, self.hi, self.below, self.below + self.inside
        for value, first, after in cuts:
            if rank < first:
                hi, end = value, first
                break
            if rank < after:
                self.values[rank] = value
                return None
            lo, start = value, after
        return _Bracket(self.column, [], lo, hi, start, end - start, self.values)


def _value(df: DataFrame, name: str) -> Column:
    return F.col(f"`{name}`").cast("double")


def exact_order_statistics(df: DataFrame, wanted: dict[str, list[float]],
                           *, accuracy: int = 10_000,
                           max_values: int = 100_000,
                           known_counts: dict[str, int] | None = None,
                           known_distinct: dict[str, int] | None = None
                           ) -> dict[str, dict[float, float | None]]:
    """Exact interpolated quantiles of numeric columns.

    ``wanted`` maps a column to probabilities in [0, 1].  The quantile at
    ``p`` interpolates linearly at position ``p * (n - 1)`` of the ascending
    non-null values.  Columns without values give None.  Callers that have
    already counted the non-null values (``known_counts``) and estimated the
    distinct values (``known_distinct``) of every column save those passes.
    """
    names = list(wanted)
    if not names:
        return {}
    if known_counts is not None and all(c in known_counts for c in names):
        counts = {f"n{i}": known_counts[c] for i, c in enumerate(names)}
    else:
        counts = df.agg(*[F.count(_value(df, c)).alias(f"n{i}")
                          for i, c in enumerate(names)]).first()
    brackets: list[_Bracket] = []
    plan: dict[str, list[tuple[float, int, int, float]]] = {}
    for i, c in enumerate(names):
        n = counts[f"n{i}"]
        plan[c] = []
        if n == 0:
            continue
        for p in wanted[c]:
            pos = p * (n - 1)
            k0, k1 = math.floor(pos), math.ceil(pos)
            plan[c].append((p, k0, k1, pos - k0))
            brackets.append(_Bracket(c, sorted({k0, k1}), inside=n))

    pending = list(brackets)
    first_round = True
    while pending:
        if (first_round and known_distinct is not None
                and all(b.column in known_distinct for b in pending)):
            sizes = {f"d{j}": known_distinct[b.column] for j, b in enumerate(pending)}
        else:
            sizes = df.agg(*[
                F.approx_count_distinct(F.when(b.contains(_value(df, b.column)),
                                               _value(df, b.column))).alias(f"d{j}")
                for j, b in enumerate(pending)]).first()
        first_round = False
        small = [b for j, b in enumerate(pending) if sizes[f"d{j}"] <= max_values]
        large = [b for j, b in enumerate(pending) if sizes[f"d{j}"] > max_values]
        if small:
            _resolve_by_collecting(df, small)
        pending = _narrow(df, large, accuracy) if large else []

    found = {(b.column, k): v for b in brackets for k, v in b.values.items()}
    result: dict[str, dict[float, float | None]] = {}
    for c in names:
        result[c] = {p: None for p in wanted[c]}
        for p, k0, k1, frac in plan[c]:
            v0, v1 = found[(c, k0)], found[(c, k1)]
            result[c][p] = v0 + (v1 - v0) * frac if frac else v0
    return result


def _resolve_by_collecting(df: DataFrame, brackets: list[_Bracket]) -> None:
    """Group each bracket's values with counts and read the ranks off."""
    tagged = F.explode(F.array(*[
        F.when(b.contains(_value(df, b.column)),
               F.struct(F.lit(j).alias("q"), _value(df, b.column).alias("v")))
        for j, b in enumerate(brackets)]))
    rows = (df.select(tagged.alias("t"))
            .where(F.col("t").isNotNull())
            .groupBy("t.q", "t.v").count()
            .collect())
    by_bracket: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        by_bracket.setdefault(r["q"], []).append((r["v"], r["count"]))
    for j, b in enumerate(brackets):
        seen = b.below
        ranks = list(b.ranks)
        for v, cnt in sorted(by_bracket.get(j, [])):
            seen += cnt
            while ranks and ranks[0] < seen:
                b.values[ranks.pop(0)] = v
        if ranks:
            raise RuntimeError(f"rank {ranks[0]} of {b.column} not found")


def _narrow(df: DataFrame, brackets: list[_Bracket], accuracy: int) -> list[_Bracket]:
    """The parts of the brackets that hold their ranks, cut at approximate percentiles."""
    margin = 2.0 / accuracy
    aggs = []
    for j, b in enumerate(brackets):
        v = _value(df, b.column)
        lo_p = max(0.0, (b.ranks[0] - b.below) / b.inside - margin)
        hi_p = min(1.0, (b.ranks[-1] + 1 - b.below) / b.inside + margin)
        aggs.append(F.percentile_approx(F.when(b.contains(v), v),
                                        [lo_p, hi_p], accuracy).alias(f"p{j}"))
    bounds = df.agg(*aggs).first()
    cuts = [sorted(set(bounds[f"p{j}"])) for j in range(len(brackets))]
    counts = []
    for j, b in enumerate(brackets):
        v = _value(df, b.column)
        for i, cut in enumerate(cuts[j]):
            counts.append(F.count_if(b.contains(v) & (v < F.lit(cut))).alias(f"less{j}_{i}"))
            counts.append(F.count_if(v == F.lit(cut)).alias(f"equal{j}_{i}"))
    row = df.agg(*counts).first()
    parts: dict[tuple, _Bracket] = {}
    for j, b in enumerate(brackets):
        placed = [(cut, b.below + row[f"less{j}_{i}"], b.below + row[f"less{j}_{i}"] + row[f"equal{j}_{i}"])
                  for i, cut in enumerate(cuts[j])]
        for rank in b.ranks:
            part = b.part_with(rank, placed)
            if part is not None:
                parts.setdefault((j, part.below), part).ranks.append(rank)
    return list(parts.values())

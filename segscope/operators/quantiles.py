"""Exact interpolated quantiles for many columns and groups, without unbounded buffers.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a hot group at scale.  This operator keeps the
exact definition (sorted values, position p·(n−1), linear interpolation
``lo + (hi − lo)·d``) but only ever sorts a bounded slice of a group:

1. one aggregate counts the non-null values per (group, feature), directly
   on the wide rows when there are no groups;
2. while a wanted rank lies in a slice larger than ``exact_limit``, a
   ``percentile_approx`` sketch over the slice proposes a narrower bracket and
   one counting aggregate places the rank exactly (below, on an edge value,
   inside, or above the bracket);
3. the remaining slices, each at most ``exact_limit`` values, are sorted per
   group and the wanted positions are picked inside Spark.

Only per-group statistics travel to the Spark driver (a few numbers per
group and feature), and bracket tables are broadcast with a size check.

Large input without groups is never unpivoted: ``column_order_statistics``
finds the ranks of all columns together in a fixed number of counting passes
over the wide rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import persist

NEG_INF = float("-inf")
POS_INF = float("inf")

# Largest number of (group, feature) keys whose statistics may come to the driver.
MAX_KEYS = 200_000


def to_long(df: DataFrame, features: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot ``features`` into (by..., feature, value) rows; NULL values are dropped."""
    pairs = ", ".join(f"named_struct('feature', '{f}', 'value', CAST(`{f}` AS DOUBLE))" for f in features)
    return df.selectExpr(*[f"`{b}`" for b in by], f"inline(array({pairs}))").where("value IS NOT NULL")


@dataclass
class _Slice:
    """Values of one key strictly between lo and hi; ``base`` values of the key lie at or below lo."""

    key: tuple
    lo: float
    hi: float
    base: int
    size: int
    ranks: set = field(default_factory=set)


def _bracket_frame(spark, keys, rows):
    schema = ", ".join(f"`{k}` {t}" for k, t in keys)
    schema += ", bid int, lo double, hi double, picks array<int>"
    if len(rows) > MAX_KEYS * 8:
        raise ValueError("too many quantile brackets to broadcast")
    return F.broadcast(spark.createDataFrame(rows, schema))


def order_statistics(
    long: DataFrame,
    by: tuple[str, ...],
    wanted: dict[tuple, set[int]],
    sizes: dict[tuple, int],
    exact_limit: int = 1_000_000,
    grid: int = 1000,
    accuracy: int = 20_000,
    max_rounds: int = 16,
) -> dict[tuple, dict[int, float]]:
    """Exact values at 0-based ranks ``wanted[key]`` of each key's sorted values.

    ``long`` holds (by..., feature, value) without NULLs; a key is the tuple of
    the ``by`` values followed by the feature name.
    """
    spark = long.sparkSession
    key_cols = [*by, "feature"]
    key_types = [(c, long.schema[c].dataType.simpleString()) for c in key_cols]
    result: dict[tuple, dict[int, float]] = {k: {} for k in wanted}
    slices = [
        _Slice(k, NEG_INF, POS_INF, 0, sizes[k], set(r)) for k, r in wanted.items() if r
    ]
    narrowing = any(s.size > exact_limit for s in slices)
    if narrowing:
        long = persist(long)
    try:
        rounds = 0
        while True:
            big = [s for s in slices if s.size > exact_limit]
            if not big:
                break
            if rounds >= max_rounds:
                raise RuntimeError(f"quantile search did not narrow down in {max_rounds} rounds")
            rounds += 1
            slices = [s for s in slices if s.size <= exact_limit] + _narrow(
                spark, long, key_cols, key_types, big, grid, accuracy, result
            )
        _pick(spark, long, key_cols, key_types, slices, result)
    finally:
        if narrowing:
            long.unpersist()
    return result


def _in_slice(long: DataFrame, brackets: DataFrame, key_cols: list[str]) -> DataFrame:
    return long.join(brackets, key_cols).where(
        (F.col("value") > F.col("lo")) & (F.col("value") < F.col("hi"))
    )


def _narrow(spark, long, key_cols, key_types, big, grid, accuracy, result):
    """One sketch round and one counting round over the slices that are still too big."""
    rows = [(*s.key, i, s.lo, s.hi, []) for i, s in enumerate(big)]
    brackets = _bracket_frame(spark, key_types, rows)
    probs = [i / grid for i in range(grid + 1)]
    sketches = {
        r["bid"]: r["q"]
        for r in _in_slice(long, brackets, key_cols)
        .groupBy("bid")
        .agg(F.percentile_approx("value", probs, accuracy).alias("q"))
        .collect()
    }
    margin = 3.0 / accuracy
    # Each slice splits into one sub-bracket per wanted rank; ranks sharing one are merged.
    plans = []
    for i, s in enumerate(big):
        q = sketches.get(i)
        for r in sorted(s.ranks):
            f = (r - s.base + 0.5) / s.size
            i_lo = math.floor((f - margin) * grid)
            i_hi = math.ceil((f + margin) * grid)
            new_lo = q[i_lo] if q is not None and i_lo >= 0 else s.lo
            new_hi = q[i_hi] if q is not None and i_hi <= grid else s.hi
            plans.append((s, r, new_lo, new_hi))
    rows = [(*s.key, j, s.lo, s.hi, []) for j, (s, _, _, _) in enumerate(plans)]
    edges = spark.createDataFrame(
        [(j, lo, hi) for j, (_, _, lo, hi) in enumerate(plans)], "bid int, nlo double, nhi double"
    )
    brackets = F.broadcast(_bracket_frame(spark, key_types, rows).join(edges, "bid"))
    v = F.col("value")
    counts = {
        r["bid"]: r
        for r in _in_slice(long, brackets, key_cols)
        .groupBy("bid")
        .agg(
            F.count_if(v < F.col("nlo")).alias("lt_lo"),
            F.count_if(v <= F.col("nlo")).alias("le_lo"),
            F.count_if(v < F.col("nhi")).alias("lt_hi"),
            F.count_if(v <= F.col("nhi")).alias("le_hi"),
        )
        .collect()
    }
    out: dict[tuple, _Slice] = {}
    for j, (s, r, nlo, nhi) in enumerate(plans):
        c = counts.get(j)
        lt_lo, le_lo, lt_hi, le_hi = (
            (c["lt_lo"], c["le_lo"], c["lt_hi"], c["le_hi"]) if c else (0, 0, 0, 0)
        )
        rel = r - s.base
        if rel < lt_lo:
            sub = (s.key, s.lo, nlo, s.base, lt_lo)
        elif rel < le_lo:
            result[s.key][r] = nlo
            continue
        elif rel < lt_hi:
            sub = (s.key, nlo, nhi, s.base + le_lo, lt_hi - le_lo)
        elif rel < le_hi:
            result[s.key][r] = nhi
            continue
        else:
            sub = (s.key, nhi, s.hi, s.base + le_hi, s.size - le_hi)
        ident = sub[:3]
        if ident not in out:
            out[ident] = _Slice(sub[0], sub[1], sub[2], sub[3], sub[4], set())
        out[ident].ranks.add(r)
    return list(out.values())


def _pick(spark, long, key_cols, key_types, slices, result):
    """Sort each remaining (bounded) slice inside Spark and pick the wanted positions."""
    if not slices:
        return
    rows = []
    for i, s in enumerate(slices):
        ranks = sorted(s.ranks)
        rows.append((*s.key, i, s.lo, s.hi, [r - s.base + 1 for r in ranks]))
    brackets = _bracket_frame(spark, key_types, rows)
    picked = (
        _in_slice(long, brackets, key_cols)
        .groupBy("bid", "picks")
        .agg(F.sort_array(F.collect_list("value")).alias("vals"))
        .select("bid", F.transform("picks", lambda p: F.element_at("vals", p)).alias("got"))
        .collect()
    )
    by_bid = {r["bid"]: r["got"] for r in picked}
    for i, s in enumerate(slices):
        got = by_bid[i]
        for r, val in zip(sorted(s.ranks), got):
            result[s.key][r] = val


# Bits of a value that each counting pass settles, from the sign downwards.
PASS_BITS = (16, 12, 12, 12, 12)


def _sortable(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned integers in the same order."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> np.uint64(63), ~bits, bits | np.uint64(1 << 63))


def _from_sortable(bits: int) -> float:
    bits = bits ^ (1 << 63) if bits >> 63 else bits ^ (2**64 - 1)
    return float(np.array([bits], dtype=np.uint64).view(np.float64)[0])


def _count_bins(prefixes: list[list[int]], width: int, left: int):
    """Counts how many values of each column share each prefix, by their next ``width`` bits; ``left`` bits follow.

    With each count comes one of the values, and whether the task met another one among them.
    """

    def fn(batches):
        shape = [(len(p), 1 << width) for p in prefixes]
        counts = [np.zeros(s, dtype=np.int64) for s in shape]
        values = [np.zeros(s, dtype=np.uint64) for s in shape]
        mixed = [np.zeros(s, dtype=bool) for s in shape]
        for batch in batches:
            for column, wanted, total, one, several in zip(batch.columns, prefixes, counts, values, mixed):
                if not wanted:
                    continue
                whole = _sortable(column.drop_null().to_numpy(zero_copy_only=False))
                for i, prefix in enumerate(wanted):
                    # At the first pass the only prefix is empty, and every value has it.
                    inside = whole if width + left == 64 else whole[whole >> np.uint64(width + left) == np.uint64(prefix)]
                    at = ((inside >> np.uint64(left)) & np.uint64((1 << width) - 1)).astype(np.int64)
                    new = total[i][at] == 0
                    one[i][at[new]] = inside[new]
                    several[i][at[one[i][at] != inside]] = True
                    np.add.at(total[i], at, 1)
        for position, total in enumerate(counts):
            which, bins = np.nonzero(total)
            columns = [np.full(len(bins), position, np.int32), which.astype(np.int32), bins.astype(np.int32), total[which, bins],
                       values[position][which, bins].view(np.int64), mixed[position][which, bins]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["position", "which", "bin", "n", "value", "mixed"])

    return fn


def column_order_statistics(df: DataFrame, wanted: dict[str, set[int]]) -> dict[str, dict[int, float]]:
    """Exact values at 0-based ranks ``wanted[column]`` of each column's sorted non-NULL values.

    Each pass counts values by their next bits among those that share the bits
    found so far, so memory and the number of passes depend neither on the
    rows nor on how the values are spread.  A rank is settled as soon as all
    values that share its bits are equal, and later passes read only the
    columns that still have open ranks.
    """
    # For each column and open rank: the bits found so far, and the rank among the values that have them.
    found = {c: {r: (0, r) for r in ranks} for c, ranks in wanted.items()}
    settled: dict[str, dict[int, float]] = {c: {} for c in wanted}
    left = 64
    for width in PASS_BITS:
        left -= width
        columns = [c for c in wanted if found[c]]
        if not columns:
            break
        wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
        prefixes = [sorted({prefix for prefix, _ in found[c].values()}) for c in columns]
        counted = wide.mapInArrow(_count_bins(prefixes, width, left), "position int, which int, bin int, n long, value long, mixed boolean")
        equal = ~F.max("mixed") & (F.min("value") == F.max("value"))
        bins: dict[tuple[int, int], list[tuple]] = {}
        for r in counted.groupBy("position", "which", "bin").agg(F.sum("n").alias("n"), F.when(equal, F.min("value")).alias("value")).collect():
            bins.setdefault((r["position"], prefixes[r["position"]][r["which"]]), []).append((r["bin"], r["n"], r["value"]))
        ends = {}
        for at, sizes in bins.items():
            sizes.sort(key=lambda b: b[0])
            ends[at] = (sizes, np.cumsum([n for _, n, _ in sizes]))
        for position, c in enumerate(columns):
            for r, (prefix, rest) in list(found[c].items()):
                sizes, end = ends[position, prefix]
                i = int(np.searchsorted(end, rest, side="right"))
                number, _, value = sizes[i]
                found[c][r] = ((prefix << width) | number, rest - (int(end[i - 1]) if i else 0))
                if value is not None:
                    settled[c][r] = _from_sortable(value % 2**64)
                    del found[c][r]
    return settled


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Neighbouring 0-based ranks and weight for position p·(n−1)."""
    pos = p * (n - 1)
    r0 = math.floor(pos)
    r1 = min(r0 + 1, n - 1)
    return r0, r1, pos - r0


def _ungrouped_values(df: DataFrame, wanted: dict[tuple, set[int]], sizes: dict[tuple, int], exact_limit: int,
                      **tuning) -> dict[tuple, dict[int, float]]:
    """Exact values at the ranks ``wanted[(column,)]``, by sorting or, for large input, by counting."""
    if any(n > exact_limit for n in sizes.values()):
        return {(f,): found for f, found in column_order_statistics(df, {f: ranks for (f,), ranks in wanted.items()}).items()}
    return order_statistics(to_long(df, [f for (f,) in wanted]), (), wanted, sizes, exact_limit=exact_limit, **tuning)


def median_filled_quantiles(df: DataFrame, features: list[str], probs: dict[str, float],
                            exact_limit: int = 1_000_000) -> dict[str, dict[str, float]]:
    """Each column's median, and its quantiles once every NULL holds that median, in one search.

    The filled values all stand together at the middle of the sorted column, so
    the ranks that the quantiles need are known before the median is.
    Returns ``{column: {"n": rows, "median": value, name: value, ...}}``, with
    ``None`` values for a column without any value.
    """
    row = df.agg(F.count("*").alias("n"), *[F.count(f).alias(f"n{i}") for i, f in enumerate(features)]).collect()[0]
    total, sizes = row["n"], {(f,): row[f"n{i}"] for i, f in enumerate(features) if row[f"n{i}"] > 0}
    places = {name: interpolation_ranks(total, p) for name, p in probs.items()} if sizes else {}
    wanted: dict[tuple, set[int]] = {}
    for at, n in sizes.items():
        low, high, _ = interpolation_ranks(n, 0.5)
        ranks = {r for r0, r1, _ in places.values() for r in (r0, r1)}
        wanted[at] = {low, high} | {r for r in ranks if r <= low} | {r - (total - n) for r in ranks if r - (total - n) >= low}
    values = _ungrouped_values(df, wanted, sizes, exact_limit) if sizes else {}
    out = {f: {"n": total, "median": None, **dict.fromkeys(probs)} for f in features}
    for (f,), n in sizes.items():
        found, (low, high, d) = values[f,], interpolation_ranks(n, 0.5)
        median = found[low] if d == 0 else found[low] + (found[high] - found[low]) * d
        first = low + 1 if median > found[low] else low

        def filled(rank: int) -> float:
            if rank < first:
                return found[rank]
            return median if rank < first + total - n else found[rank - (total - n)]

        out[f]["median"] = median
        for name, (r0, r1, d) in places.items():
            lo, hi = filled(r0), filled(r1)
            out[f][name] = lo if d == 0 else lo + (hi - lo) * d
    return out


def exact_quantiles(
    df: DataFrame,
    features: list[str],
    probs: dict[str, float],
    by: tuple[str, ...] = (),
    exact_limit: int = 1_000_000,
    **tuning,
) -> dict[tuple, dict[str, float]]:
    """Linearly interpolated quantiles of each feature (per ``by`` group).

    Returns ``{(by..., feature): {"n": count, name: value, ...}}``; a key whose
    feature has no value at all is returned with ``n`` 0 and ``None`` quantiles.
    Only non-empty keys appear for grouped input.
    """
    long = to_long(df, features, by)
    key_cols = [*by, "feature"]
    if by:
        counts = long.groupBy(*key_cols).agg(F.count("*").alias("n")).limit(MAX_KEYS + 1).collect()
        if len(counts) > MAX_KEYS:
            raise ValueError("too many groups for per-group quantiles")
        sizes = {tuple(r[c] for c in key_cols): r["n"] for r in counts}
    else:
        # One pass over the wide rows counts every feature's values.
        row = df.agg(*[F.count(f).alias(f"n{i}") for i, f in enumerate(features)]).collect()[0]
        sizes = {(f,): row[f"n{i}"] for i, f in enumerate(features) if row[f"n{i}"] > 0}
    wanted: dict[tuple, set[int]] = {}
    plan: dict[tuple, dict[str, tuple[int, int, float]]] = {}
    for k, n in sizes.items():
        plan[k] = {name: interpolation_ranks(n, p) for name, p in probs.items()}
        wanted[k] = {r for (r0, r1, _) in plan[k].values() for r in (r0, r1)}
    if by:
        values = order_statistics(long, by, wanted, sizes, exact_limit=exact_limit, **tuning)
    else:
        values = _ungrouped_values(df, wanted, sizes, exact_limit, **tuning)
    out: dict[tuple, dict[str, float]] = {}
    for k, n in sizes.items():
        row: dict[str, float] = {"n": n}
        for name, (r0, r1, d) in plan[k].items():
            lo, hi = values[k][r0], values[k][r1]
            row[name] = lo if d == 0 else lo + (hi - lo) * d
        out[k] = row
    if not by:
        for f in features:
            out.setdefault((f,), {"n": 0, **{name: None for name in probs}})
    return out

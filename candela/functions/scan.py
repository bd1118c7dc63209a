"""Exponentially weighted means as window expressions.

Both forms used by the indicators reduce to the linear recurrence
``s[i] = d*s[i-1] + u[i]`` with ``d = 1 - a`` and ``i`` counted from 0:

- recursive mean (EMA, MACD): ``u[0] = x[0]``, later ``u[i] = a*x[i]``;
  the mean is ``s[i]``;
- adjusted mean (RSI, ATR): ``u = x``; the mean is ``s[i]*a/(1 - d^(i+1))``,
  the weighted mean with weights ``d^(i-k)``.

Spark has no recursive window, and the closed form ``d^i * sum(u*d^-i)``
overflows after a few thousand bars. So the series is cut into blocks of
``B`` rows. Inside a block the running sum is rescaled by ``d^-j`` (``j`` the
row within the block, so the scale stays finite); the block then adds what
earlier blocks come to at its start, times ``d^(j+1)``.

A block weakens everything before it by ``d^B``, less than 1e-19. So of the
earlier blocks, only the last one that ended in something other than zero and
the one before it can matter, and each row looks up just these two ends. They
may lie far back: after a long run of zeros nothing else is left, and the ratio
of two such sums still counts. Everything stays in built-in window functions
that share one sort, without an extra shuffle (``partitionBy(symbol, block)`` is
satisfied by the hash partitioning on ``symbol``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_BLOCK_DECAY = 45.0    # -B*ln(d) at least this: older blocks vanish below 1e-19
MAX_BLOCK_DECAY = 575.0   # -B*ln(d) at most this: d^-B stays finite
DEFAULT_BLOCK = 1024


def block_size(decays) -> int:
    """A block length valid for every decay factor in ``decays`` (each in (0, 1))."""
    logs = [-math.log(d) for d in decays if 0.0 < d < 1.0]
    if not logs:
        return DEFAULT_BLOCK
    lo = math.ceil(MIN_BLOCK_DECAY / min(logs))
    hi = math.floor(MAX_BLOCK_DECAY / max(logs))
    if lo <= DEFAULT_BLOCK <= hi:
        return DEFAULT_BLOCK
    if lo <= hi:
        return lo
    raise ValueError("decay factors too far apart for one block size; scan them separately")


def decayed_sums(df: DataFrame, terms: dict[str, tuple[Column, float]], index: str = "i",
                 partition: str = "symbol", keep_blocks: bool = False) -> DataFrame:
    """Adds, for every ``out -> (u, d)``, ``out = s[i]`` with ``s[i] = d*s[i-1] + u[i]``.

    All series share one block size and one sort. ``index`` must be the dense
    0-based row number in series order and every ``u`` non-NULL. A call with
    ``keep_blocks`` leaves its block columns in place, and the next call with the
    same block size then needs no sort of its own.
    """
    plain = {out: u for out, (u, d) in terms.items() if d == 0.0}
    scanned = {out: (u, d) for out, (u, d) in terms.items() if d != 0.0}
    for _, d in scanned.values():
        if not 0.0 < d < 1.0:
            raise ValueError("decay must lie in [0, 1)")
    if plain:
        df = df.withColumns(plain)
    if not scanned:
        return df
    try:
        size = block_size([d for _, d in scanned.values()])
    except ValueError:                                     # no common size: one series at a time
        for out, term in scanned.items():
            df = decayed_sums(df, {out: term}, index, partition)
        return df
    names = f"__block_{size}", f"__row_{size}"
    if names[0] not in df.columns:
        df = df.withColumns({names[0]: F.floor(F.col(index) / F.lit(size)).cast("long"),
                             names[1]: F.pmod(F.col(index), F.lit(size)).cast("long")})
    block, j = F.col(names[0]), F.col(names[1])
    in_block = (Window.partitionBy(partition, names[0]).orderBy(index)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # blocks follow the index, so this is series order, and the order that the rows are in already
    before = (Window.partitionBy(partition).orderBy(names[0], index)
              .rowsBetween(Window.unboundedPreceding, -1))
    log = {out: math.log(d) for out, (_, d) in scanned.items()}
    df = df.withColumns({f"__in_{out}": F.sum(u * F.exp(F.lit(-log[out]) * j)).over(in_block) * F.exp(F.lit(log[out]) * j)
                         for out, (u, _) in scanned.items()})
    ended = j == size - 1
    df = df.withColumns({f"__end_{out}": F.last(F.when(ended, F.col(f"__in_{out}")), ignorenulls=True).over(before)
                         for out in scanned})
    df = df.withColumns({f"__far_{out}": F.last(F.when(ended & (F.col(f"__in_{out}") != 0), F.struct(
        block.alias("block"),
        (F.col(f"__in_{out}") + F.coalesce(F.col(f"__end_{out}"), F.lit(0.0)) * F.lit(d ** size)).alias("value"))),
        ignorenulls=True).over(before) for out, (_, d) in scanned.items()})
    carried = {}
    for out in scanned:
        far = F.col(f"__far_{out}")
        since = (block - 1 - far["block"]) * size + j + 1
        carried[out] = F.col(f"__in_{out}") + F.coalesce(far["value"] * F.exp(F.lit(log[out]) * since), F.lit(0.0))
    df = df.withColumns(carried).drop(*[f"__{part}_{out}" for part in ("in", "end", "far") for out in scanned])
    return df if keep_blocks else df.drop(*names)


def decayed_sum(df: DataFrame, u: Column, d: float, out: str, index: str = "i",
                partition: str = "symbol") -> DataFrame:
    """Adds ``out = s[i]``, where ``s[i] = d*s[i-1] + u[i]`` within each ``partition``."""
    return decayed_sums(df, {out: (u, d)}, index, partition)


def recursive_terms(x: Column, alpha: float, index: str = "i") -> tuple[Column, float]:
    """``(u, d)`` of the recursive mean: ``u[0] = x[0]``, later ``alpha*x``."""
    return F.when(F.col(index) == 0, x).otherwise(F.lit(alpha) * x), 1.0 - alpha


def adjusted_norm(alpha: float, index: str = "i") -> Column:
    """Factor turning the decayed sum of ``x`` into the adjusted (weighted) mean."""
    d = 1.0 - alpha
    if d == 0.0:
        return F.lit(1.0)
    return F.lit(alpha) / (F.lit(1.0) - F.exp(F.lit(math.log(d)) * (F.col(index) + 1)))


def recursive_ewm(df: DataFrame, x: str, alpha: float, out: str, index: str = "i",
                  partition: str = "symbol") -> DataFrame:
    """``y[0] = x[0]``, ``y[i] = (1-alpha)*y[i-1] + alpha*x[i]`` (pandas ``adjust=False``)."""
    u = F.when(F.col(index) == 0, F.col(x)).otherwise(F.lit(alpha) * F.col(x))
    return decayed_sum(df, u, 1.0 - alpha, out, index, partition)


def adjusted_ewm(df: DataFrame, x: str, alpha: float, out: str, index: str = "i",
                 partition: str = "symbol") -> DataFrame:
    """Weighted mean of ``x[0..i]`` with weights ``(1-alpha)^(i-k)`` (pandas ``adjust=True``)."""
    d = 1.0 - alpha
    df = decayed_sum(df, F.col(x), d, out, index, partition)
    if d == 0.0:
        return df
    norm = F.lit(alpha) / (F.lit(1.0) - F.exp(F.lit(math.log(d)) * (F.col(index) + 1)))
    return df.withColumn(out, F.col(out) * norm)

"""Ordered computations over long sequences without one task per sequence.

A run log or a game can be as large as a third of all rows, so a window
partitioned only by the run would put that whole run into one task. These
helpers split each ordered sequence into blocks, do the ordered work inside a
block in parallel, and stitch blocks together through a small per-block table
(one row per block, so it holds rows / block size entries):

- ``ordinal``: dense 0-based row number per group.
- ``halo_window``: any window of at most ``halo`` preceding rows (lag, trailing
  means); each block also receives the last ``halo`` rows of the block before it.
- ``running_sums``: inclusive cumulative sums, minima and maxima.
- ``forward_fill``: last non-null value up to the current row.

The block size only changes how work is spread, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows (or order-value span) per block. Large enough that the per-block tables
# stay tiny, small enough that one block fits comfortably in a task.
BLOCK_ROWS = 1 << 18

_B = "__blk"


def _block(order: str, span: int) -> Column:
    return F.floor(F.col(order) / F.lit(span)).cast("long")


def ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    out: str = "ord",
    span: int = BLOCK_ROWS,
) -> DataFrame:
    """Adds a dense 0-based row number per ``keys`` group, following ``order``.

    The first order column must be numeric; blocks are ranges of its value of
    width ``span``. Later order columns only break ties.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    d = df.withColumn(_B, _block(order[0], span))
    local = F.row_number().over(Window.partitionBy(*keys, _B).orderBy(*order)) - 1
    d = d.withColumn("__local", local)
    sizes = d.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, _B, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (
        d.join(offsets, [*keys, _B])
        .withColumn(out, (F.col("__off") + F.col("__local")).cast("long"))
        .drop(_B, "__local", "__off")
    )


def halo_window(
    df: DataFrame,
    keys: Sequence[str],
    ord_col: str,
    halo: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Adds window columns that look back at most ``halo`` rows.

    ``ord_col`` must be a dense 0-based ordinal (see ``ordinal``). ``columns``
    receives a window spec partitioned by the keys and ordered by the ordinal and
    returns the new columns. Rows near the end of a block are copied into the
    next block, so every row sees its ``halo`` predecessors.
    """
    if halo > block_rows:
        raise ValueError(f"halo {halo} exceeds the block size {block_rows}")
    keys = list(keys)
    home = F.floor(F.col(ord_col) / F.lit(block_rows)).cast("long")
    d = df.withColumn("__home", home)
    if halo > 0:
        tail = F.pmod(F.col(ord_col), F.lit(block_rows)) >= F.lit(block_rows - halo)
        copies = F.when(tail, F.array(F.col("__home"), F.col("__home") + 1)).otherwise(F.array(F.col("__home")))
        d = d.withColumn(_B, F.explode(copies))
    else:
        d = d.withColumn(_B, F.col("__home"))
    w = Window.partitionBy(*keys, _B).orderBy(ord_col)
    d = d.withColumns(columns(w))
    return d.filter(F.col(_B) == F.col("__home")).drop(_B, "__home")


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    sums: dict[str, Column] | None = None,
    span: int = BLOCK_ROWS,
    mins: dict[str, Column] | None = None,
    maxs: dict[str, Column] | None = None,
) -> DataFrame:
    """Adds inclusive cumulative sums (and running minima and maxima) per group.

    Rows tied on every order column must not occur (order by a unique column
    last), so the result is deterministic. A sum over no non-null values is 0;
    a minimum or maximum over none is NULL.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    specs = [(n, e, "sum") for n, e in (sums or {}).items()]
    specs += [(n, e, "min") for n, e in (mins or {}).items()]
    specs += [(n, e, "max") for n, e in (maxs or {}).items()]
    agg = {"sum": F.sum, "min": F.min, "max": F.max}
    d = df.withColumn(_B, _block(order[0], span))
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"__in_{n}": agg[k](e).over(w) for n, e, k in specs})
    totals = d.groupBy(*keys, _B).agg(*[agg[k](e).alias(f"__tot_{n}") for n, e, k in specs])
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, _B, *[agg[k](f"__tot_{n}").over(before).alias(f"__off_{n}") for n, _, k in specs]
    )
    d = d.join(offsets, [*keys, _B])

    def combine(n: str, k: str) -> Column:
        inner, off = F.col(f"__in_{n}"), F.col(f"__off_{n}")
        if k == "sum":
            return F.coalesce(inner, F.lit(0)) + F.coalesce(off, F.lit(0))
        pick = F.least if k == "min" else F.greatest
        return pick(inner, off)

    d = d.withColumns({n: combine(n, k) for n, _, k in specs})
    return d.drop(_B, *[f"__in_{n}" for n, _, _ in specs], *[f"__off_{n}" for n, _, _ in specs])


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    cols: Sequence[str],
    span: int = BLOCK_ROWS,
    suffix: str = "",
) -> DataFrame:
    """Replaces each column by its last non-null value up to and including the row.

    With ``suffix`` the filled values go to new columns ``<col><suffix>``.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    cols = list(cols)
    d = df.withColumn(_B, _block(order[0], span))
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({f"__in_{c}": F.last(c, ignorenulls=True).over(w) for c in cols})
    ordkey = F.struct(*[F.col(o) for o in order])
    lasts = d.groupBy(*keys, _B).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordkey)).alias(f"__last_{c}") for c in cols]
    )
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(
        *keys, _B, *[F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__carry_{c}") for c in cols]
    )
    d = d.join(carried, [*keys, _B], "left")
    d = d.withColumns({f"{c}{suffix}": F.coalesce(F.col(f"__in_{c}"), F.col(f"__carry_{c}")) for c in cols})
    return d.drop(_B, *[f"__in_{c}" for c in cols], *[f"__carry_{c}" for c in cols])


def number_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str = "game_no",
    span: int = BLOCK_ROWS,
) -> DataFrame:
    """Numbers segments from 0; a new one starts where ``value`` strictly falls.

    Rows are ordered by ``order`` (numeric, unique within a group). Rows whose
    ``value`` is NULL are left out. Adds ``out``, ``fall`` (true where the row
    starts a new segment after the first) and ``falls`` (their number in the group).

    Falls are counted inside blocks of ``order``. One summary row per block, with
    its first and last value, gives the falls before it and the one at its edge.
    """
    keys = list(keys)
    d = df.filter(F.col(value).isNotNull()).withColumn(_B, _block(order, span))
    w = Window.partitionBy(*keys, _B).orderBy(order)
    d = d.withColumn("__prev", F.lag(value).over(w))
    inner = F.coalesce(F.col(value) < F.col("__prev"), F.lit(False))
    d = d.withColumn("__in", F.sum(inner.cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = d.groupBy(*keys, _B).agg(
        F.max("__in").alias("__n"), F.min_by(value, order).alias("__first"), F.max_by(value, order).alias("__last")
    )
    over = Window.partitionBy(*keys).orderBy(_B)
    blocks = blocks.withColumn("__edge", F.coalesce(F.col("__first") < F.lag("__last").over(over), F.lit(False)))
    total = F.col("__n") + F.col("__edge").cast("long")
    blocks = blocks.select(
        *keys, _B, "__edge", (F.sum(total).over(over.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")).alias("__off"),
        F.sum(total).over(Window.partitionBy(*keys)).alias("falls"),
    )
    d = d.join(blocks, [*keys, _B])
    d = d.withColumns({out: F.col("__off") + F.col("__in"), "fall": inner | (F.col("__prev").isNull() & F.col("__edge"))})
    return d.drop(_B, "__prev", "__in", "__edge", "__off")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: ``n`` and each named quantile, interpolated linearly between
    order statistics at position p x (n - 1), as numpy's default does.

    A mergeable sketch first gives a range of values that surely holds the wanted
    positions, since its ranks are at most n / ``accuracy`` off. Then the values
    below the range are only counted, and those inside it are counted one by one.
    So no group is sorted or gathered as a whole, and the result does not depend
    on how rows are partitioned.
    """
    keys = list(keys)
    d = df.select(*keys, F.col(value).alias("__v")).filter(F.col(value).isNotNull())
    off = 3 / accuracy
    edges = [e for p in probs.values() for e in (max(p - off, 0.0), min(p + off, 1.0))]
    ranges = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("__v", edges, accuracy).alias("__e"), F.min("__v").alias("__min"), F.max("__v").alias("__max")
    )
    cells = []
    for k, p in enumerate(probs.values()):
        few = F.col("n") <= accuracy  # the range is too narrow for them, so all are counted one by one
        low = F.when(few | F.lit(edges[2 * k] == 0), F.col("__min")).otherwise(F.col("__e")[2 * k])
        high = F.when(few | F.lit(edges[2 * k + 1] == 1), F.col("__max")).otherwise(F.col("__e")[2 * k + 1])
        inside = F.when(F.col("__v") >= low, F.col("__v"))  # null for all values below the range
        cells.append(F.when(F.col("__v") <= high, F.struct(F.lit(k).alias("__k"), (F.lit(p) * (F.col("n") - 1)).alias("__at"), inside.alias("__v"))))
    counted = d.join(ranges, keys).select(*keys, "n", F.inline(F.array_compact(F.array(*cells))))
    counted = counted.groupBy(*keys, "n", "__k", "__at", "__v").agg(F.count(F.lit(1)).alias("__rows"))
    upto = F.sum("__rows").over(Window.partitionBy(*keys, "__k").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("__end", upto)

    def value_at(place: Column) -> Column:
        return F.max(F.when((place < F.col("__end")) & (place >= F.col("__end") - F.col("__rows")), F.col("__v")))

    at = F.col("__at")
    found = ranked.groupBy(*keys, "n", "__k", "__at").agg(value_at(F.floor(at)).alias("__low"), value_at(F.ceil(at)).alias("__high"))
    between = F.col("__low") + (at - F.floor(at)) * (F.col("__high") - F.col("__low"))
    return found.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("__k") == k, between)).alias(name) for k, name in enumerate(probs)])


def slice_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    start: int | None = None,
    stop: int | None = None,
    tail: int | None = None,
) -> DataFrame:
    """Rows of each group by position in ``order``: the half-open range
    [start, stop), or with ``tail`` the last ``tail`` rows. Positions come from
    ``ordinal`` (blocked), so no group is sorted in one task; the result keeps
    an ``ord`` column."""
    d = ordinal(df, keys, order, "ord")
    if tail is not None:
        sizes = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        return d.join(sizes, list(keys)).filter(F.col("ord") >= F.col("__n") - tail).drop("__n")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ord") >= start)
    if stop is not None:
        cond = cond & (F.col("ord") < stop)
    return d.filter(cond)

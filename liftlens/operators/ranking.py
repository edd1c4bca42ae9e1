"""Global row positions and exact quantiles without single-task groups.

Exact percentiles with Spark's ``percentile`` aggregate hold every distinct
value of a group in one task's memory, which fails when one group holds a large
share of the rows. ``exact_quantiles`` instead brackets each wanted rank with
an approximate sketch and counts only the values inside the bracket (no sort). ``global_positions`` numbers rows in a total order
with a distributed range sort: each partition numbers its rows locally and
the partition sizes (one row per partition) give offsets; the sorted rows are
written once as a checkpoint in the shared folder, which both fixes the range
partitions for all later reads and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.session import reliable_checkpoint

POSITION = "_pos"
# Rank accuracy of the sketch that brackets each wanted rank (rank error <= n / accuracy).
SKETCH_ACCURACY = 10_000
# Quantiles taken from a sketch, and the largest share of the values that a bracket of them holds.
STEPS = 1_000
SHARE = 5 / STEPS
# Values that the brackets of one group may hold when they are counted one by one.
WINDOW_VALUES = 1_000_000
# Groups whose brackets are broadcast; with more of them, Spark chooses the join.
BROADCAST_GROUPS = 10_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the lower 33 bits


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_positions(df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in the total order ``order_by``.

    Rows equal in all ordering columns may take their positions in any order.
    The sorted, numbered rows are checkpointed once: range bounds are sampled
    per plan, so every later read must see the same materialised partitions.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    numbered = reliable_checkpoint(ranged.withColumn("_rid", rid))
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_rid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    )
    # One row per partition: a bounded table, so broadcasting it is safe.
    sizes = numbered.groupBy("_part").agg((F.max("_local") + 1).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(POSITION, F.col("_offset") + F.col("_local"))
        .drop("_rid", "_part", "_local", "_offset")
    )


def _around(grid: Column, size: Column, first: Column, last: Column) -> tuple[Column, Column]:
    """Values at or below position ``first`` and at or above ``last`` of ``size`` sorted values.

    ``grid`` holds their approximate quantiles. One more step on each side makes up for the error.
    """
    low = F.greatest(F.floor((first + 0.5) / size * STEPS) - 1, F.lit(0))
    high = F.least(F.ceil((last + 0.5) / size * STEPS) + 1, F.lit(STEPS))
    return grid[low.cast("int")], grid[high.cast("int")]


def _sketch(value: Column | str, accuracy: int) -> Column:
    return F.percentile_approx(value, [i / STEPS for i in range(STEPS + 1)], accuracy)


def _with_brackets(vals: DataFrame, brackets: DataFrame, groups: list[str]) -> DataFrame:
    """Each value with its group's brackets; they are broadcast if they are few."""
    few = brackets.count() <= BROADCAST_GROUPS
    return vals.join(F.broadcast(brackets) if few else brackets, groups)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    probs: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
    window: int = WINDOW_VALUES,
) -> DataFrame:
    """Per group, the p-quantiles of the non-null values, linearly interpolated.

    The quantile p is the value at position ``p * (n - 1)`` of the group's
    sorted values, interpolated between its two neighbours (numpy's default).
    Returns ``group_cols`` plus one double column per name in ``probs``; groups
    without values are absent.

    1. A sketch of each group gives a bracket around every wanted position, which holds a small
       fixed share of the values. Further sketches of the values inside narrow the brackets, until
       they are expected to hold at most ``window`` values.
    2. One aggregate counts each distinct value inside a bracket, and all values between two
       brackets together. Running totals over these few rows give the exact values.

    Brackets that miss their position (not expected) are made up for by ``exact_quantiles_by_sort``.
    """
    v = F.col(value) if isinstance(value, str) else value
    groups = list(group_cols) or ["_all"]
    vals = df.select(*[F.col(g) for g in group_cols], v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    keys = [F.lit(0).alias("_all")] if not group_cols else [F.col(g) for g in groups]
    vals = vals.select(*keys, "_v")
    wanted = range(len(probs))

    stats = vals.groupBy(*groups).agg(F.count("*").alias("_n"), _sketch("_v", accuracy).alias("_grid"))
    brackets = []
    for p in probs.values():
        rank = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = _around(F.col("_grid"), F.col("_n"), F.floor(rank), F.ceil(rank))
        brackets.append(
            F.struct(
                F.floor(rank).alias("first"), F.ceil(rank).alias("last"), (rank - F.floor(rank)).alias("part"),
                low.alias("low"), high.alias("high"),
            )
        )
    found = reliable_checkpoint(stats.select(*groups, "_n", F.array(*brackets).alias("_b")))
    expected = (found.agg(F.max("_n")).first()[0] or 0) * SHARE
    while expected > window:
        found = reliable_checkpoint(_narrowed(vals, found, groups, len(probs), accuracy))
        expected *= SHARE

    def bracket(i: int) -> Column:
        return F.col("_b")[i]

    inside, passed = F.lit(False), F.lit(0)
    for i in wanted:
        inside = inside | F.col("_v").between(bracket(i)["low"], bracket(i)["high"])
        passed = passed + (F.col("_v") > bracket(i)["high"]).cast("int")
    counted = (
        _with_brackets(vals, found.select(*groups, "_b"), groups)
        .groupBy(*groups, F.when(inside, F.col("_v")).alias("_exact"), F.when(~inside, passed).alias("_between"))
        .agg(F.count("*").alias("_c"), F.min("_v").alias("_least"))
    )
    so_far = Window.partitionBy(*groups).orderBy("_least").rowsBetween(Window.unboundedPreceding, 0)
    totals = counted.withColumn("_total", F.sum("_c").over(so_far)).join(found.select(*groups, "_b"), groups)

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("_total") > position, F.struct("_least", F.col("_exact").isNull().alias("missed"))))

    picked = totals.groupBy(*groups).agg(
        *[at(bracket(i)["first"]).alias(f"_first{i}") for i in wanted],
        *[at(bracket(i)["last"]).alias(f"_last{i}") for i in wanted],
        *[F.first(bracket(i)["part"]).alias(f"_part{i}") for i in wanted],
    )
    missed = F.lit(False)
    columns = []
    for i, name in enumerate(probs):
        first, last = F.col(f"_first{i}"), F.col(f"_last{i}")
        missed = missed | first["missed"] | last["missed"]
        columns.append((first["_least"] + (last["_least"] - first["_least"]) * F.col(f"_part{i}")).alias(name))
    out = reliable_checkpoint(picked.select(*groups, *columns, missed.alias("_missed")))
    solved = out.where(~F.col("_missed")).select(*group_cols, *probs)
    if out.where("_missed").isEmpty():
        return solved
    again = vals.join(out.where("_missed").select(*groups), groups, "left_semi")
    return solved.unionByName(exact_quantiles_by_sort(again, group_cols, "_v", probs))


def _narrowed(vals: DataFrame, found: DataFrame, groups: list[str], wanted: int, accuracy: int) -> DataFrame:
    """Brackets inside the given ones, from a sketch of the values that each of them holds."""
    aggregates = []
    for i in range(wanted):
        low, high = F.col("_b")[i]["low"], F.col("_b")[i]["high"]
        held = F.when(F.col("_v").between(low, high), F.col("_v"))
        aggregates += [
            F.count_if(F.col("_v") < low).alias(f"_below{i}"), F.count(held).alias(f"_held{i}"), _sketch(held, accuracy).alias(f"_grid{i}")
        ]
    inner = _with_brackets(vals, found.select(*groups, "_b"), groups).groupBy(*groups).agg(*aggregates)
    brackets = []
    for i in range(wanted):
        old, below = F.col("_b")[i], F.col(f"_below{i}")
        low, high = _around(F.col(f"_grid{i}"), F.col(f"_held{i}"), old["first"] - below, old["last"] - below)
        brackets.append(
            F.struct(old["first"].alias("first"), old["last"].alias("last"), old["part"].alias("part"), low.alias("low"), high.alias("high"))
        )
    return found.join(inner, groups).select(*groups, "_n", F.array(*brackets).alias("_b"))


def approximate_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Per group, a value of the group whose position is within 1% of its size from ``p * (n - 1)``.

    Where so few positions exist that none is that close, it is the nearest one. One aggregate with a
    sketch of fixed size; groups without values are absent.
    """
    steps = 200
    grid = F.percentile_approx(value, [i / steps for i in range(steps + 1)], 10_000)
    stats = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(F.count("*").alias("_n"), grid.alias("_grid"))

    def nearest(p: float) -> Column:
        position = F.rint(F.lit(p) * (F.col("_n") - 1))
        return F.col("_grid")[F.rint((position + 0.5) / F.col("_n") * steps).cast("int")].cast("double")

    return stats.where("_n > 0").select(*group_cols, *[nearest(p).alias(name) for name, p in probs.items()])


def exact_quantiles_by_sort(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    probs: Mapping[str, float],
) -> DataFrame:
    """``exact_quantiles`` by a distributed sort: every value gets its global
    position (see ``global_positions``) and the rows at the wanted positions are
    picked out with a join. Costs a full sort; used as the fallback.
    """
    v = F.col(value) if isinstance(value, str) else value
    groups = list(group_cols) or ["_all"]
    vals = df.select(*[F.col(g) for g in group_cols], v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not group_cols:
        vals = vals.withColumn("_all", F.lit(0))
    pos = global_positions(vals, [*groups, "_v"])
    # Groups are contiguous in the total order: their first position and size.
    bounds = pos.groupBy(*groups).agg(F.min(POSITION).alias("_start"), F.count(F.lit(1)).alias("_n"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in probs.items()])
    targets = bounds.select(*groups, "_start", "_n", F.explode(wanted).alias("_q")).select(
        *groups,
        F.col("_q.name").alias("_name"),
        (F.col("_q.p") * (F.col("_n") - 1)).alias("_rank"),
        "_start",
    )
    targets = targets.select(
        *groups,
        "_name",
        (F.col("_start") + F.floor("_rank")).alias("_lo"),
        (F.col("_start") + F.ceil("_rank")).alias("_hi"),
        (F.col("_rank") - F.floor("_rank")).alias("_frac"),
    )
    picked_positions = targets.select(F.explode(F.array("_lo", "_hi")).alias(POSITION)).distinct()
    picked = pos.select(POSITION, "_v").join(picked_positions, POSITION, "left_semi")
    lo = picked.select(F.col(POSITION).alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(F.col(POSITION).alias("_hi"), F.col("_v").alias("_vhi"))
    solved = targets.join(lo, "_lo").join(hi, "_hi").select(
        *groups, "_name", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("_qv")
    )
    out = solved.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_qv"))).alias(name) for name in probs]
    )
    return out.drop("_all") if not group_cols else out


def rank_within(df: DataFrame, partition_cols: Sequence[str], order_by: Sequence[Column], k: int | None, name: str = "rank") -> DataFrame:
    """Rank rows from 1 per partition by ``order_by``; keep ranks up to ``k`` when given.

    Used on aggregated rows; Spark plans the limit as a per-partition
    ``WindowGroupLimit`` before the final window.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_by) if partition_cols else Window.orderBy(*order_by)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where(F.col(name) <= k) if k is not None else ranked


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered from 1 (a top-k report).

    The limit runs as a distributed ``TakeOrderedAndProject``; numbering then
    touches at most ``k`` rows.
    """
    limited = df.orderBy(*order_by).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))

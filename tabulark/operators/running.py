"""Running totals and neighbouring rows within groups, in a given order, without
giving a whole group to one task.

``Window.partitionBy(g).orderBy(o)`` places every row of a group in a single
task, so one large group (a column with millions of levels, a scoring run with
a third of the log) becomes one straggler. Here a sample of the rows cuts each
group into ranges of the order; a window runs within (group, range), and the
totals of a group's earlier ranges are added. One row in ``ROWS_PER_RANGE`` is
a cut, so there are more ranges the more rows there are, and groups too small
to be sampled are one range. Everything is a built-in expression, and the
result equals the window's running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

ROWS_PER_RANGE = 50_000
MOST_CUTS = 4096


def _cuts_below(cuts: Column, at: Column) -> Column:
    """How many of the ascending ``cuts`` lie below ``at``. Looking at every
    s-th of them first, s being the root of their number, keeps thousands of
    cuts as cheap as a few dozen."""
    step = F.ceil(F.sqrt(F.size(cuts))).cast("int")
    firsts = F.transform(F.sequence(F.lit(0), F.floor((F.size(cuts) - 1) / step).cast("int")),
                         lambda i: F.get(cuts, i * step))
    before = F.size(F.filter(firsts, lambda cut: cut < at)) - 1
    return F.when(before < 0, 0).otherwise(before * step + F.size(
        F.filter(F.slice(cuts, F.greatest(before, F.lit(0)) * step + 1, step), lambda cut: cut < at)))


def in_ranges(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
               rows_per_range: int) -> DataFrame:
    """``df`` with ``_group``, ``_at`` (the values of ``order``) and the number
    of its ``_range`` within the group."""
    keyed = df.withColumns({
        "_group": F.struct(*([F.col(g).alias(f"g{i}") for i, g in enumerate(group_cols)]
                             or [F.lit(0).alias("g0")])),
        "_at": F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])})
    cuts = (keyed.select("_group", "_at", F.xxhash64("_group", "_at").alias("_drawn"))
            .where(F.pmod("_drawn", F.lit(rows_per_range)) == 0).orderBy("_drawn").limit(MOST_CUTS)
            .groupBy(F.col("_group").alias("_cut_group"))
            .agg(F.sort_array(F.collect_list("_at")).alias("_cuts")))
    passed = _cuts_below(F.col("_cuts"), F.col("_at"))
    return (keyed.join(F.broadcast(cuts), F.col("_group").eqNullSafe(F.col("_cut_group")), "left")
            .withColumn("_range", F.when(F.col("_cuts").isNull(), 0).otherwise(passed))
            .drop("_cut_group", "_cuts"))


def _with_earlier(ranged: DataFrame, earlier: DataFrame) -> DataFrame:
    """Attach to each row what ``earlier`` (_group, _range, ...) says of the
    ranges before its own: at most one row per cut."""
    named = earlier.where("_range > 0").withColumnsRenamed(
        {"_group": "_earlier_group", "_range": "_earlier_range"})
    return ranged.join(F.broadcast(named), F.col("_group").eqNullSafe(F.col("_earlier_group"))
                       & (F.col("_range") == F.col("_earlier_range")), "left")


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                   measures: Sequence[str], outputs: Sequence[str] | None = None,
                   rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add, for each row, the inclusive running sum of each integer measure
    within its group, by ascending ``order`` (negate a number to count down).

    ``order`` must be a total order within a group (ties would make the sums
    depend on arrival order); its NULLs come first. NULL measures count as 0.
    The output keeps all input columns plus one bigint column per measure
    (named ``cum_<measure>`` unless ``outputs`` is given). Groups are cut in
    proportion to their rows, about every ``rows_per_range`` of them but at most
    ``MOST_CUTS`` times altogether, which bounds both broadcast tables.
    """
    outputs = list(outputs) if outputs else [f"cum_{m}" for m in measures]
    ranged = in_ranges(df, group_cols, order, rows_per_range)
    amounts = [F.coalesce(F.col(m).cast("bigint"), F.lit(0).cast("bigint")) for m in measures]
    earlier = (Window.partitionBy("_group").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (ranged.groupBy("_group", "_range")
               .agg(*[F.sum(a).alias(f"_total{i}") for i, a in enumerate(amounts)])
               .select("_group", "_range", *[F.sum(f"_total{i}").over(earlier).alias(f"_offset{i}")
                                             for i in range(len(amounts))]))
    within = (Window.partitionBy("_group", "_range").orderBy("_at")
              .rowsBetween(Window.unboundedPreceding, 0))
    summed = ranged.withColumns({f"_sum{i}": F.sum(a).over(within) for i, a in enumerate(amounts)})
    return _with_earlier(summed, offsets).select(
        *df.columns, *[(F.col(f"_sum{i}") + F.coalesce(f"_offset{i}", F.lit(0))).alias(o)
                       for i, o in enumerate(outputs)])


def previous_values(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    value: str, output: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``output``: ``value`` in the row before, within the group and by
    ascending ``order``; NULL in a group's first row. Order by falling values to
    look at the row after. ``order`` must be a total order within a group."""
    ranged = in_ranges(df, group_cols, order, rows_per_range).withColumn("_value", F.struct(value))
    ends = (ranged.groupBy("_group", "_range").agg(F.max_by("_value", "_at").alias("_end"))
            .withColumn("_end", F.lag("_end").over(Window.partitionBy("_group").orderBy("_range"))))
    before = F.lag("_value").over(Window.partitionBy("_group", "_range").orderBy("_at"))
    return _with_earlier(ranged.withColumn("_before", before), ends).select(
        *df.columns, F.coalesce("_before", "_end")[value].alias(output))


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       name: str = "rank") -> DataFrame:
    """row_number() within each group by ascending ``order`` (a total order),
    as bigint, computed with :func:`running_totals`."""
    return running_totals(df.withColumn("_one", F.lit(1)), group_cols, order, ["_one"], [name]).drop("_one")

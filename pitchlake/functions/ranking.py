"""Row positions and running sums within groups that stay spread out when a
group is huge.

`row_number()` or a running `sum` over a window partitioned by a group key
sorts the whole group in one task. Here the rows are range-partitioned on
(group, order) instead, so one group can span many tasks; each task numbers
its own rows (and sums its own values) and adds what the group's rows in
earlier tasks contribute, taken from a table with one row per (task, group).
The tagged rows are checkpointed, so every branch that reads them sees the
same row ids. Group keys may be null: a null key is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.session import checkpointed


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where null equals null."""
    renamed = right.select(*[F.col(c).alias(c + "_r") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(k + "_r"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[k + "_r" for k in keys])


def positions(df: DataFrame, keys: list[str], order: list[str], sum_of: str | list[str] | None = None) -> DataFrame:
    """Add `pos` (1-based, in `order` order within `keys`) and `group_size`;
    for each column of `sum_of`, also `running_<column>`, its sum over the
    group's rows up to and including this one. Without keys the whole table is
    one group.

    `order` must make rows unique within a group so positions are
    deterministic and recomputation after a lost task gives the same result.
    """
    summed = [sum_of] if isinstance(sum_of, str) else sum_of or []
    ordered = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    tagged = checkpointed(ordered.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_rid", 33)))
    within = Window.partitionBy("_part", *keys).orderBy("_rid")
    up_to = within.rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumns({"_lpos": F.row_number().over(within)} | {
        f"_lsum_{c}": F.sum(c).over(up_to) for c in summed})
    sizes = tagged.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in summed])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_pos0"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("group_size"),
        *[F.coalesce(F.sum(f"_s_{c}").over(earlier), F.lit(0)).alias(f"_sum0_{c}") for c in summed])
    joined = join_null_safe(local, offsets, ["_part", *keys], "left")
    out = joined.withColumns({"pos": F.col("_pos0") + F.col("_lpos")} | {
        f"running_{c}": F.col(f"_sum0_{c}") + F.col(f"_lsum_{c}") for c in summed})
    return out.drop("_rid", "_part", "_lpos", "_pos0", *[f"_{kind}_{c}" for kind in ("lsum", "sum0") for c in summed])

"""Increasing ids in a total order, without a single-task window.

A global ``row_number()`` with no partition runs in one task. Instead the
rows are range-partitioned on the order key, each range is numbered locally,
and each range adds the row count of the ranges before it. Only the per-range
counts (one small row per partition) are broadcast back. The result depends on the
order alone, not on how Spark splits the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.session import ensure_checkpoint_dir


def _tag_ranges(df: DataFrame, n: int, keys) -> DataFrame:
    """Range-partition ``df`` on ``keys`` and tag each row with its range.

    The tagged rows are stored once with a reliable checkpoint. Both the
    per-range totals and the per-row pass then read the same assignment:
    two separate range shuffles each sample their own boundaries and could
    disagree, and a stored copy also stays the same when executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()).checkpoint()


def assign_serial(df: DataFrame, order: list[str], out: str = "serial",
                  start_after=0, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``start_after`` + 1-based position of each row in
    ``order`` (which must be a unique key). ``start_after`` is a number or a
    one-row, one-column DataFrame (for example a ``max`` of existing ids)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _tag_ranges(df, n, order)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_range").orderBy(*order)
    numbered = ranged.withColumn("_pos", F.row_number().over(local))
    out_df = numbered.join(F.broadcast(offsets), "_range")
    base = F.lit(start_after) if not isinstance(start_after, DataFrame) else F.col("_base")
    if isinstance(start_after, DataFrame):
        b = start_after.select(F.coalesce(F.col(start_after.columns[0]), F.lit(0)).alias("_base"))
        out_df = out_df.crossJoin(F.broadcast(b))
    return out_df.withColumn(out, (base + F.col("_off") + F.col("_pos")).cast("bigint")) \
                 .drop("_range", "_off", "_pos", "_base")


def weight_before(df: DataFrame, group: list[str], order_col: str, weight: str, out: str,
                  descending: bool = False, nulls_first: bool = True,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows of the same ``group``
    that come before the row in ``order_col`` order (0 when none). See
    :func:`value_before`."""
    return value_before(df, group, order_col, weight, out, "sum", descending, nulls_first,
                        partitions)


def value_before(df: DataFrame, group: list[str], order_col: str, value: str, out: str,
                 how: str = "sum", descending: bool = False, nulls_first: bool = True,
                 partitions: int | None = None) -> DataFrame:
    """Add ``out``: the ``sum`` (0 when none) or ``max`` (NULL when none) of
    ``value`` over the rows of the same ``group`` that come before the row
    in ``order_col`` order. ``order_col`` must be unique within a group
    (NULL counts as one value, placed first or last).

    Rows are range-partitioned on (group, order_col), so a group holding a
    third of the data is split over many tasks instead of one window
    partition. Each range aggregates its own rows; a small table of
    per-(range, group) aggregates supplies what the earlier ranges of the
    group contribute.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unknown aggregate {how!r}")
    agg = F.sum if how == "sum" else F.max
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    c = F.col(order_col)
    if descending:
        key = c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    else:
        key = c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    ranged = _tag_ranges(df, n, [*[F.col(g).asc_nulls_first() for g in group], key])
    totals = ranged.groupBy("_range", *group).agg(agg(value).alias("_t"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_range").alias("_o_range"),
                            *[F.col(g).alias(f"_o_{g}") for g in group],
                            agg("_t").over(earlier).alias("_off"))
    local = Window.partitionBy("_range", *group).orderBy(key) \
                  .rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_in_range", agg(value).over(local))
    on = [F.col("_range") == F.col("_o_range")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    joined = with_local.join(offsets, on)
    if how == "sum":
        combined = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(F.col("_in_range"), F.lit(0))
    else:
        combined = F.greatest(F.col("_off"), F.col("_in_range"))
    return joined.withColumn(out, combined) \
                 .drop("_range", "_in_range", "_off", "_o_range", *[f"_o_{g}" for g in group])


def running_totals(df: DataFrame, group: list[str], order: list, value: str, line: str, total: str,
                   partitions: int | None = None) -> DataFrame:
    """Number the rows of each ``group`` from 1 in ``order`` (sort columns that
    leave no ties) as ``line``, and sum ``value`` up to each row as ``total``
    (NULL counts as 0).

    Rows are range-partitioned on (group, order), so a group may take many
    tasks. Only the first group of a range can have rows in earlier ranges;
    what those add is one row for each range, and is broadcast.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _tag_ranges(df, n, [*[F.col(g).asc_nulls_first() for g in group], *order])
    added = F.coalesce(F.col(value), F.lit(0).cast(df.schema[value].dataType))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_n"), F.sum(added).alias("_t")) \
                   .select(F.col("_range").alias("_b_range"), *[F.col(g).alias(f"_b_{g}") for g in group],
                           F.sum("_n").over(earlier).alias("_n_before"), F.sum("_t").over(earlier).alias("_t_before")) \
                   .filter(F.col("_n_before").isNotNull())
    local = Window.partitionBy("_range", *group).orderBy(*order)
    so_far = local.rowsBetween(Window.unboundedPreceding, 0)
    on = [F.col("_range") == F.col("_b_range")] + [F.col(g).eqNullSafe(F.col(f"_b_{g}")) for g in group]
    return (ranged.withColumns({"_line": F.row_number().over(local), "_sum": F.sum(added).over(so_far)})
            .join(F.broadcast(before), on, "left")
            .select(*df.columns, (F.col("_line") + F.coalesce("_n_before", F.lit(0))).alias(line),
                    (F.col("_sum") + F.coalesce("_t_before", F.lit(0))).alias(total)))

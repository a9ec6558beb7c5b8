"""Row numbers and running totals over groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starweave.limits import HOT_KEY_ROWS, fits_broadcast
from starweave.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``pos`` column.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", row_number).filter(F.col("pos") <= k)


def with_distributed_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``place``, a 1-based row number, globally or within a small, fixed number of groups.

    Rows are range-partitioned, sorted and numbered within each partition, then joined to a table
    with one offset per partition and group. ``order_by`` must have no ties.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() _range", "monotonically_increasing_id() _row"
        )
    )
    range_keys = [*keys, "_range"]
    stats = numbered.groupBy(*range_keys).agg(
        F.expr("count(*) AS _size"), F.expr("max(_row) AS _last")
    )
    offset = F.sum("_size").over(_cumulative_window(keys, ["_range"])) - F.col("_last")
    offsets = F.broadcast(stats.select(*range_keys, offset.alias("_shift")))
    return numbered.join(offsets, range_keys).select(
        *df.columns, F.expr("_row + _shift AS place")
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, **amounts: Column
) -> DataFrame:
    """Add a per-group running total for each amount; ``F.lit(1)`` gives the row number.

    Uses a single window if all groups are known to be small, else :func:`ranged_running_totals`.
    ``df`` is scanned twice and ``order_by`` must have no ties.
    """
    hot_keys = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS.of(df.sparkSession))
    )
    if not (fits_broadcast(df) or hot_keys.isEmpty()):
        return ranged_running_totals(df, keys, order_by, **amounts)
    window = _cumulative_window(keys, order_by)
    return df.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )


def ranged_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, **amounts: Column
) -> DataFrame:
    """Compute running totals for groups of any size, even one that contains every row.

    Rows are split into range partitions of similar size. Each partition computes local running
    totals and adds the totals of the preceding partitions. The partitioned data is materialized
    because Spark picks the range boundaries by sampling.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    staged = materialize(partitioned)
    range_keys = [*keys, "_range"]

    totals = staged.groupBy(*range_keys).agg(
        *[F.sum(x).alias(f"_{name}") for name, x in amounts.items()]
    )
    offset_window = _cumulative_window(keys, ["_range"])
    offsets = totals.withColumns(
        {
            f"_{name}": F.sum(f"_{name}").over(offset_window) - F.col(f"_{name}")
            for name in amounts
        }
    )
    window = _cumulative_window(range_keys, order_by)
    return staged.join(offsets, range_keys).select(
        *df.columns,
        *[
            (F.col(f"_{name}") + F.sum(x).over(window)).alias(name)
            for name, x in amounts.items()
        ],
    )


def _cumulative_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

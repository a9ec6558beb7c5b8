"""Size thresholds and checks that select an execution strategy. They never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_TASK = 32 << 20
_BYTE_UNITS = "bkmgtp"


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = ConfigurableLimit("spark.starweave.hotKeyRows", 100_000)
# Maximum number of likes per user or business from which a single task generates pairs.
PAIRING_LIMIT = ConfigurableLimit("spark.starweave.pairingLimit", 1000)
# Maximum bytes of a vector catalogue to broadcast; the remainder is searched in cells.
SEARCH_BROADCAST_BYTES = ConfigurableLimit(
    "spark.starweave.searchBroadcastBytes", 64 << 20
)
# Vectors per search cell; 0 derives the size from the vector dimension.
SEARCH_CELL_SIZE = ConfigurableLimit("spark.starweave.searchCellSize", 0)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a stored table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return _estimate_plan_bytes(table) <= _parse_bytes(threshold)


def task_count(df: DataFrame) -> int:
    """Return a partition count for compute-heavy work, with at least one partition per core."""
    spark = df.sparkSession
    partitions_by_size = _estimate_plan_bytes(df) // BYTES_PER_TASK
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(partitions_by_size, shuffle_partitions),
    )


def repartition_small_input(table: DataFrame) -> DataFrame:
    """Repartition an input of a few small, possibly unsplittable files before expensive work.

    Larger inputs already have enough parallelism and are never shuffled.
    """
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _estimate_plan_bytes(table) < BYTES_PER_TASK
        and len(table.inputFiles()) < parallelism
    )
    return table.repartition(parallelism) if is_small else table


def _estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file-based for a table, pessimistic after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string such as ``10MB``, ``512k`` or ``-1`` into bytes."""
    size = size.strip().lower()
    digits = size.rstrip(_BYTE_UNITS)
    return int(digits) << 10 * _BYTE_UNITS.index(size[len(digits) :][:1])

"""Library-specific Spark settings. They tune execution and scheduling but never affect the resulting data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key that a single task may sort or buffer; larger groups are split across tasks.
MAX_GROUP_ROWS = Setting("spark.channelmill.maxGroupRows", 100_000)

# Target rows per task for shuffles whose row count is computed in advance.
ROWS_PER_TASK = Setting("spark.channelmill.rowsPerTask", 250_000)

# Maximum playlist pages traversed within a single task; longer page chains are traversed with joins.
MAX_CHAIN_NODES = Setting("spark.channelmill.maxChainNodes", 1_024)

# Maximum runs listed in a single filter for Parquet predicate pushdown.
MAX_NAMED_RUNS = Setting("spark.channelmill.maxNamedRuns", 10_000)

# Maximum runs per batch for centralized file listing; larger batches distribute the listing across tasks.
MAX_LISTED_RUNS = Setting("spark.channelmill.maxListedRuns", 1_000)

# Maximum runs to broadcast when joining runs to their rows; above this, the join shuffles by channel.
MAX_BROADCAST_RUNS = Setting("spark.channelmill.maxBroadcastRuns", 200_000)

# Input split size in bytes for reading a file referenced by an event.
SPLIT_BYTES = Setting("spark.channelmill.splitBytes", 16 * 1024**2)

# Maximum lines per landed part file, and the approximate rows per part file in a run's Parquet export.
LINES_PER_FILE = Setting("spark.channelmill.linesPerFile", 100_000)

# Target file size in bytes after compaction.
TARGET_FILE_BYTES = Setting("spark.channelmill.targetFileBytes", 256 * 1024**2)

# Approximate row limit per compacted file, since a single task sorts each file.
# Files up to a quarter of `TARGET_FILE_BYTES` are not split further, regardless of row count.
ROWS_PER_FILE = Setting("spark.channelmill.rowsPerFile", 1_000_000)

# Approximate number of group members compared pairwise in one tile.
TILE_SIZE = Setting("spark.channelmill.tileSize", 256)

# Maximum upserts that a keyed table merges on read; exceeding it triggers compaction of the small recent ones.
MAX_UPSERTS = Setting("spark.channelmill.maxUpserts", 64)

# The equivalent compaction threshold for the loads of tables published per run.
MAX_LOADS = Setting("spark.channelmill.maxLoads", 64)

# Micro-batch trigger interval in seconds. With 0, the stream processes all available data and then stops.
TRIGGER_SECONDS = Setting("spark.channelmill.triggerSeconds", 0)

# Spark's shuffle partition count, used for steps whose cost is not reflected in their input size.
SHUFFLE_TASKS = Setting("spark.sql.shuffle.partitions", 200)

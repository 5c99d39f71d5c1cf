"""Scale partitioning with input size, so that more rows produce more tasks rather than larger ones."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from marque.session import spark_settings

# Target number of input rows per shuffle partition.
ROWS_PER_TASK = 1 << 19

# Bytes per task from files or coalesced shuffle partitions. Small records use many times this in a sort or hash map.
BYTES_PER_TASK = 16 << 20

# A task that writes to fewer table partitions than this keeps a file open for each, which avoids a sort.
_OPEN_FILES = 16

_PARTITION_COUNT_CONFS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def limit_task_size(spark: SparkSession, num_rows: int) -> AbstractContextManager[None]:
    """Temporarily cap task size for an input of ``num_rows`` small records, preserving stricter session settings.

    Unlike ``repartition``, this allows map-side aggregation of hot keys before the shuffle. The settings apply to
    work run or started inside the ``with`` block, not to a DataFrame that is only defined there.
    """
    conf = spark.conf
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    num_tasks = -(-num_rows // ROWS_PER_TASK)
    settings = {
        **{
            name: max(int(configured), num_tasks)
            for name in _PARTITION_COUNT_CONFS
            if (configured := conf.get(name))
        },
        **{
            name: min(parse_bytes(conf.get(name)), BYTES_PER_TASK)
            for name in _PARTITION_SIZE_CONFS
        },
        "spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES,
    }
    return spark_settings(spark, {name: str(value) for name, value in settings.items()})

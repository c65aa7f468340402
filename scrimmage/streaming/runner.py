"""Read a directory of files as a stream, and run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from scrimmage.schemas import RAW_TABLE_SCHEMAS
from scrimmage.workspace import is_local

FILES_PER_BATCH_SETTING = "spark.scrimmage.maxFilesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_stream_start_lock = Lock()


def read_input_stream(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Stream the Parquet files in ``input_dir`` using the declared schema of a raw table."""
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    return (
        spark.readStream.schema(RAW_TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def run_available_now(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on every available micro-batch, then stop.

    Spark retries a failed micro-batch with the same batch ID, so ``process_batch`` must be idempotent on that ID.
    """
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
    )
    with _apply_state_store_defaults(stream_df.sparkSession):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query inherits them when it starts."""
    # Use RocksDB because state grows unbounded without a watermark and would exhaust the heap.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # State partitions are never coalesced, and Spark's default of 200 is too many for a single machine.
    if is_local(spark.sparkContext.master):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

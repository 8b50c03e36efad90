"""Write streams to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.frames import create_small_dataframe
from loanlab.sources.filesystem import SharedPath
from loanlab.sources.scratch import is_local, scratch_scope
from loanlab.sources.storage import StoredTable

# Late data is always accepted, so state is never evicted. RocksDB keeps it off-heap and uploads only the changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCHES_PER_COMPACTION = 32


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, without a watermark. Streaming state is one row per key.

    ``dropDuplicates`` would shuffle every duplicate, whereas an aggregation combines them map-side. A key is new if
    its earliest and latest batch timestamps are equal.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    first_values = [
        F.first(name).alias(name) for name in stream.columns if name not in keys
    ]
    aggregated = timestamped.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"), *first_values
    )
    return aggregated.filter("is_new").select(*stream.columns)


def run_stream(
    stream: DataFrame,
    tables: Sequence[StoredTable],
    changes: Callable[[DataFrame], Sequence[DataFrame]],
    interval: str | None,
    input_fingerprint: str = "",
) -> DataFrame:
    """Append each micro-batch's ``changes`` to ``tables``, one DataFrame per table, and return the first table's rows.

    Without an ``interval``, the query processes the available input and stops. With one, such as ``1 minute``, it
    triggers at that interval until stopped. The checkpoint is stored next to the first table. Each table records its
    last committed batch ID, so replaying a batch is idempotent.

    A stream that would double-count reread rows should pass ``input_fingerprint``. Resuming fails if it has changed.
    """
    spark = stream.sparkSession
    checkpoint_dir = f"{tables[0].path}_progress"
    _require_same_inputs(
        SharedPath(spark, f"{checkpoint_dir}/inputs"), input_fingerprint
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if batch_id <= tables[0].position():
                # The tables may skip a replayed batch, but it must still be evaluated to update Spark's state store.
                batch_df.write.format("noop").mode("append").save()
            for table, change in zip(tables, changes(batch_df), strict=True):
                table.append(change, position=batch_id)
                if table.pending_changes() >= _BATCHES_PER_COMPACTION:
                    # Readers of the versions superseded by the last compaction have had a full cycle to finish.
                    table.retire_own()
                    table.compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    with _apply_state_store_defaults(spark):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return (
        tables[0].read()
        if tables[0].exists()
        else changes(create_small_dataframe(spark, [], stream.schema))[0]
    )


def _require_same_inputs(fingerprint_file: SharedPath, input_fingerprint: str) -> None:
    if not fingerprint_file.exists():
        fingerprint_file.publish_text(input_fingerprint)
    elif fingerprint_file.read_text() != input_fingerprint:
        raise ValueError(
            "an input table was replaced since this stream began; give it a new output folder"
        )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the config when it starts."""
    conf = spark.conf
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own RocksDB instance, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            conf.unset(key)

"""Start streaming queries that apply their micro-batches to the lake."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.folders import scratch_scope
from quotemill.lake import Lake
from quotemill.session import STATE_PARTITIONS

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_stream_start_lock = Lock()


def start(
    lake: Lake,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `apply_batch` with each micro-batch and its 1-based number.

    The last batch may be replayed after a restart.
    """

    def apply_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            apply_batch(batch, batch_id + 1)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        apply_in_scratch_scope
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _stream_start_lock, _stream_defaults(lake.spark):
        return writer.option("checkpointLocation", lake.stream_checkpoint(name)).start()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup, so they can be reverted.

    State never expires, so it is kept on disk. The number of state partitions is fixed permanently at the first start:
    `spark.quotemill.statePartitions` if set, otherwise the session's shuffle partitions, otherwise one per core.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        _SHUFFLE_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism),
    }
    original_conf = {name: spark.conf.get(name, None) for name in defaults}
    overrides = {
        name: value for name, value in defaults.items() if original_conf[name] is None
    }
    if state_partitions := spark.conf.get(STATE_PARTITIONS, None):
        overrides[_SHUFFLE_PARTITIONS_CONF] = state_partitions
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])

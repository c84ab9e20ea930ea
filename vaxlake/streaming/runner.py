"""Start streaming queries that are checkpointed in the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaxlake import layout
from vaxlake.sources.lake import Lake

# Records may arrive years late, so no stream sets a watermark and state is never evicted. RocksDB
# keeps that state on disk, whereas Spark's default state store would keep it on the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream `name`, or resume it from its checkpoint in the lake.

    With a trigger `interval` such as '5 minutes' it keeps running; otherwise it processes the
    available data and stops. Spark replays an uncommitted batch on restart, so `write_batch` must
    be idempotent.
    """
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", (lake.root / layout.STREAM_PROGRESS / name).uri)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    # A query copies the session config when it starts, so the config can be restored afterwards.
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, STATE_STORE_CONFIG[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)

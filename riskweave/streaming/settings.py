"""Default Spark configuration for streaming jobs. Values set on the session take precedence."""

from riskweave.session import FILE_SETTINGS

STREAM_SETTINGS = {
    **FILE_SETTINGS,
    # A cached micro-batch is read only once or twice, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Unbounded state outgrows the executor heap, so store it on local disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join task; the default format opens and commits four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

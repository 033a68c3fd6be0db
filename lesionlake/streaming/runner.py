"""Write streams to tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lesionlake.session import ROCKSDB, STATE_STORE
from lesionlake.sinks.tables import KeyedTable
from lesionlake.workspace import session_setting


@dataclass(frozen=True)
class StreamRun:
    """Run a streaming query with its checkpoint and tables in `folder`. Reusing the folder resumes the query.

    Without an `interval`, the query processes all available data and returns. With one, such as '1 minute', it
    polls for new files until stopped. State is kept off-heap in RocksDB unless the session configures a state store.
    """

    folder: str
    interval: str | None = None

    def append(self, stream_df: DataFrame, table_name: str) -> DataFrame:
        """Append the stream to a Parquet table exactly once, and return that table."""
        path = f"{self.folder}/{table_name}"
        self._run(
            stream_df.sparkSession,
            stream_df.writeStream.format("parquet").option("path", path),
        )
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)

    def upsert(
        self, agg_df: DataFrame, table_name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the rows that each micro-batch changed into a keyed table, and return that table."""
        table = KeyedTable(
            agg_df.sparkSession,
            f"{self.folder}/{table_name}",
            agg_df.schema.toDDL(),
            keys,
        )
        self.for_each_batch(agg_df, table.upsert, "update")
        return table.read()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `write_batch` with each micro-batch and its batch ID. The last batch is replayed after a failure."""
        self._run(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(mode).foreachBatch(write_batch),
        )

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_setting(spark, STATE_STORE, spark.conf.get(STATE_STORE, ROCKSDB)):
            query = (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

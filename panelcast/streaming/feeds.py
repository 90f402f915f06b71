"""Read input tables as streams and run streaming queries on them.

A streaming job stores its tables and checkpoints under one ``output`` directory and resumes from there on
restart. No job uses a watermark, because redeliveries and corrections must be handled however late they
arrive. State is one small entry per ID or day and is stored in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelcast import schemas
from panelcast.runtime import estimate_num_partitions, temporary_settings
from panelcast.sources import files
from panelcast.sources.tables import read_or_empty, table_path

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """Settings for consuming a file stream.

    A job processes the available data and exits, unless ``follow`` keeps it waiting for new files.
    ``files_per_batch`` limits the micro-batch size. ``state_partitions`` cannot change after a stream's
    first run, and defaults to an estimate based on the input size at that time.
    """

    follow: bool = False
    files_per_batch: int = 1000
    state_partitions: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        path = table_path(data_dir, table_name)
        if files.is_file(spark, path):
            # The file source requires a directory or glob, so match a single file with a glob.
            path = table_path(data_dir, f"{{{table_name}}}")
        reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[table_name])
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(path)
        )

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str,
        **writers: DataStreamWriter,
    ) -> None:
        """Run the named ``writers`` concurrently until all terminate. If one fails, stop the others."""
        input_dfs = (
            read_or_empty(spark, data_dir, name)
            for name in ("sales_reports", "forecast_requests")
        )
        queries = []
        n_partitions = self.state_partitions or estimate_num_partitions(
            spark, *input_dfs
        )
        default_conf = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        try:
            with temporary_settings(
                spark,
                {**default_conf, "spark.sql.shuffle.partitions": str(n_partitions)},
            ):
                for name, writer in writers.items():
                    writer = (
                        writer if self.follow else writer.trigger(availableNow=True)
                    )
                    queries.append(
                        writer.option(
                            "checkpointLocation", f"{output}/_checkpoints/{name}"
                        ).start()
                    )
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping the first record received.

    Streaming deduplication has no map-side partial step, so duplicates are first dropped within each Arrow
    batch before the shuffle. This keeps a heavily redelivered key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def create_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends to a Parquet directory with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", path)


def create_update_writer(
    agg_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create an update-mode writer that passes the changed rows of ``agg_df`` to ``process_batch``.

    The last micro-batch may be replayed after a restart, so ``process_batch`` must be idempotent:
    it should set values rather than increment them.
    """
    return agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )

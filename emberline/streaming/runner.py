"""Start streaming queries and resume them from checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from emberline.sources import files
from emberline.sources.keyed_table import KeyedTable
from emberline.sources.runs import RunLog
from emberline.sources.scratch import new_scratch_path, scratch_scope

# Defaults, applied only to keys that are not already set on the session.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """Manage the checkpoint and tables of a streaming job under ``STATE_DIR/NAME``.

    On restart, Spark replays the unfinished micro-batch from its checkpoint. All writes are upserts
    by key, so the replay neither loses nor duplicates data.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        state_dir: files.Location | None,
        every: str | None,
    ) -> None:
        self.spark = spark
        self.home = files.join(state_dir or new_scratch_path(spark, "state"), name)
        self.trigger = {"processingTime": every} if every else {"availableNow": True}

    def table(self, name: str, schema: StructType | str, keys: list[str]) -> KeyedTable:
        """Return the keyed table ``name`` in the job's state directory."""
        return KeyedTable(self.spark, files.join(self.home, name), schema, keys)

    def when_changed(self, fingerprint: str, refresh_fn: Callable[[], None]) -> None:
        """Call ``refresh_fn`` unless its last run completed on static tables with the same ``fingerprint``."""
        run_log = RunLog(self.spark, files.join(self.home, "_static"))
        if not run_log.is_up_to_date(fingerprint):
            run = run_log.begin(fingerprint)
            with scratch_scope(self.spark):
                refresh_fn()
            run_log.complete(run)

    def for_each_batch(
        self, stream_df: DataFrame, batch_fn: Callable[[DataFrame, str], object]
    ) -> None:
        """Run the stream, calling ``batch_fn`` with each micro-batch's new or changed rows and its name."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_fn(batch_df, str(batch_id))

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = writer.option(
            "checkpointLocation", files.join(self.home, "checkpoint")
        ).trigger(**self.trigger)
        with _use_state_store_settings(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults.

    A streaming query copies the session config when it starts, so they are only needed during startup.
    """
    settings = {
        **STATE_STORE_SETTINGS,
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

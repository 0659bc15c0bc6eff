"""Streaming sinks that write to tables.

Spark replays the last micro-batch after a restart, so every sink is idempotent. None uses a
watermark, so late rows are never dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.catalog.commits import APPEND_STREAM_PROPERTY, recover_interrupted_write
from martwright.catalog.partitioning import Partitioning, bucket_of
from martwright.catalog.relations import Layout, Relation
from martwright.errors import MartwrightError
from martwright.operators.joins import has_non_null_key
from martwright.operators.latest import latest_per_key, deduplicate_mostly_unique
from martwright.operators.rollup import Rollup
from martwright.operators.strategies import find_matched_keys
from martwright.plans.incremental import Incremental
from martwright.plans.summaries import merge_into_summary, upsert_groups
from martwright.plans.tables import append_rows, overwrite_partitions, rewrite_rows
from martwright.session import session_settings

_PROGRESS_PROPERTY = "martwright.stream_progress"

# Keep streaming state on disk rather than on the executor heap, unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TableStream:
    """A configured stream writer and its target tables.

    ``checkpoint_dir`` is the stream's checkpoint location on shared storage. The tables record it
    and reject any other location, whose new batches would be mistaken for replays.
    """

    writer: DataStreamWriter
    tables: Sequence[Relation]
    is_plain_append: bool = False

    def start(self, checkpoint_dir: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as ``processingTime="5 minutes"``."""
        for table in self.tables:
            self._claim(table, checkpoint_dir)
        writer = self.writer.option("checkpointLocation", checkpoint_dir).trigger(
            **trigger
        )
        spark = self.tables[0].spark
        conf = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        with session_settings(spark, conf):
            return (
                writer.toTable(str(self.tables[0]))
                if self.is_plain_append
                else writer.start()
            )

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(checkpoint_dir, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            for table in self.tables:
                table.refresh()

    def _claim(self, table: Relation, checkpoint_dir: str) -> None:
        # Store a hash because the catalog redacts values that look like URLs or secrets.
        digest = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()
        stored_digest = table.properties().get(_PROGRESS_PROPERTY)
        if stored_digest is None:
            if self.is_plain_append and not table.read().isEmpty():
                raise MartwrightError(
                    f"{table} has rows, which an appending stream would hide"
                )
            append_properties = (
                {APPEND_STREAM_PROPERTY: "true"} if self.is_plain_append else {}
            )
            table.set_properties({_PROGRESS_PROPERTY: digest, **append_properties})
        elif stored_digest != digest:
            raise MartwrightError(
                f"{table} belongs to the stream of another progress folder"
            )


def append_to(stream: DataFrame, target: Relation) -> TableStream:
    """Append the stream to a table with exactly-once semantics.

    Readers only see files recorded in the file sink's metadata log, so the table rejects all other
    writes once the stream has been started.
    """
    if not (target.exists() and APPEND_STREAM_PROPERTY in target.properties()):
        _create_if_missing(target, Layout.of(stream))
    return TableStream(
        stream.writeStream.format("parquet"), [target], is_plain_append=True
    )


def load_into(
    stream: DataFrame, target: Relation, settings: Incremental
) -> TableStream:
    """Load each micro-batch as one run of an incremental model.

    A batch is marked complete only after it is written. The model needs a strict high-water mark
    to filter out replayed rows if the stream stops between those two steps.
    """
    if settings.high_water is None or settings.lookback is not None:
        raise ValueError("A streamed model needs a high_water column and no lookback")
    _create_if_missing(target, Layout.of(stream, settings.partition_by))

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = target.in_session(batch_df.sparkSession)
        if not table.layout().has_run(batch_id):
            settings.load(table, batch_df)
            table.set_properties(table.layout().after_run(batch_id).properties)

    return TableStream(stream.writeStream.foreachBatch(load_batch), [target])


def upsert_latest(
    stream: DataFrame,
    target: Relation,
    quarantine: Relation,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: Partitioning = None,
) -> TableStream:
    """Upsert the latest row per key by ``order_by``, regardless of which batch it arrives in.

    Rows with a null key go to the quarantine table, which is partitioned by batch ID so that a
    replay overwrites its own partition.
    """
    _create_if_missing(target, Layout.of(stream, partition_by))
    _create_if_missing(
        quarantine, Layout.of(_with_batch_id(stream, 0), partition_by="batch_id")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        null_key_df = _with_batch_id(batch_df.filter(~has_non_null_key(keys)), batch_id)
        overwrite_partitions(quarantine.in_session(spark), null_key_df)
        _upsert_latest_batch(
            target.in_session(spark),
            batch_df.filter(has_non_null_key(keys)),
            keys,
            order_by,
        )

    return TableStream(
        stream.writeStream.foreachBatch(upsert_batch), [target, quarantine]
    )


def summarize_into(
    partials_df: DataFrame, target: Relation, rollup: Rollup
) -> TableStream:
    """Merge a stream of partial aggregates into a summary table, which holds all the state."""
    _create_if_missing(
        target, Layout.of(rollup.total(partials_df), rollup.partition_by)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = target.in_session(batch_df.sparkSession)
        if table.layout().has_run(batch_id + 1):
            raise MartwrightError(f"{table} is ahead of this stream's saved progress")
        merge_into_summary(table, batch_df, rollup, run=batch_id)

    return TableStream(partials_df.writeStream.foreachBatch(merge_batch), [target])


def upsert_totals(
    totals_df: DataFrame, target: Relation, keys: Sequence[str]
) -> TableStream:
    """Upsert the updated groups of a streaming aggregation, including groups with null keys."""
    _create_if_missing(target, Layout.of(totals_df, bucket_of(keys)))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table = target.in_session(batch_df.sparkSession)
        upsert_groups(table, table.layout(), batch_df, keys, combine=lambda _, new: new)

    return TableStream(
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch), [target]
    )


def _create_if_missing(table: Relation, layout: Layout) -> None:
    recover_interrupted_write(table)
    if not table.exists():
        table.create(layout)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def _upsert_latest_batch(
    table: Relation, batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert a batch, keeping the latest row per key. Unmatched target rows are not shuffled."""
    matches = (
        find_matched_keys(table.read(), batch_df, keys)
        if table.read().inputFiles()
        else None
    )
    if matches is None or not matches.key_count:
        append_rows(table, deduplicate_mostly_unique(batch_df, keys, order_by))
        return
    inserts_df = deduplicate_mostly_unique(
        matches.rows_unmatched(batch_df), keys, order_by
    )

    def apply_upserts(target_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            matches.rows_matched(target_df.unionByName(batch_df)), keys, order_by
        )
        return (
            matches.rows_unmatched(target_df)
            .unionByName(inserts_df)
            .unionByName(latest_df)
        )

    rewrite_rows(
        table, apply_upserts, lambda df: matches.rows_matched(df).unionByName(batch_df)
    )

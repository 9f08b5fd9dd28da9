"""Streaming jobs: the same analyses fed by Structured Streaming file sources.

Each job reads a raw table as a stream of files, keeps its progress in a
checkpoint folder, and runs until the files present have been processed
(``availableNow``). With ``every``, an interval such as ``1 minute``, it goes on with
the files that arrive until the query is stopped.

Exactly-once output uses two patterns:

* the file sink with its own commit log (``stream_link_edges_dedup``), and
* ``foreachBatch`` writes that are idempotent per batch id: a batch either
  writes its own folder (overwritten if the batch is replayed after a
  failure) or merges into a published table whose log records the last
  batch applied, so a replayed batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tessera.plans.current import current_version, publish, read_published
from tessera.plans.models import RAW_MODEL, saved_model
from tessera.session import is_directory, scratch_path
from tessera.sources import links, readlogs
from tessera.sources import profiles as prof
from tessera.sources.profiles import PROFILE_WIDTH
from tessera.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream (its folder, or its single file within the data folder)."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_available(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> None:
    """Run a streaming query over everything available now, then stop; with an interval, until it is stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    q = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return output or f"{base}/output", checkpoint or f"{base}/checkpoint"


def _merging(table: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]):
    """A foreachBatch function merging each batch into a published table exactly once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        v = current_version(spark, table)
        if v is not None and int(v["batch_id"]) >= batch_id:
            return
        publish(merge(read_published(spark, table), batch), table, {"batch_id": str(batch_id)})
    return apply


def stream_read_log_counts(spark: SparkSession, data_dir: str, output: str | None = None,
                           checkpoint: str | None = None, every: str | None = None) -> DataFrame:
    """Running line counts per folder day; the final table equals the batch daily counts."""
    output, checkpoint = _paths(spark, "stream-read-log-counts", output, checkpoint)
    counts = stream_table(spark, data_dir, "read_logs").groupBy("day").agg(F.count("*").alias("lines"))

    def replace(current, batch):
        # Complete mode: every batch carries the whole, updated result.
        return batch

    run_available(counts.writeStream.outputMode("complete").foreachBatch(_merging(output, replace)), checkpoint, every)
    return read_published(spark, output)


def stream_link_edges_dedup(spark: SparkSession, data_dir: str, output: str | None = None,
                            checkpoint: str | None = None, every: str | None = None) -> DataFrame:
    """Distinct page edges, each emitted once; seen edges are kept as streaming state."""
    output, checkpoint = _paths(spark, "stream-link-edges", output, checkpoint)
    edges = links.link_line_edges(stream_table(spark, data_dir, "link_lines")).dropDuplicates(["src", "dst"])
    run_available(edges.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, every)
    return spark.read.parquet(output).select("src", "dst")


def _upsert(*keys: str):
    """A merge that replaces the rows of a table whose keys a batch changed."""
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        values = [c for c in batch.columns if c not in keys]
        rows = current.withColumn("newer", F.lit(0)).unionByName(batch.withColumn("newer", F.lit(1)))
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "newer").alias("v")).select(*keys, "v.*")
    return merge


def stream_doc_popularity(spark: SparkSession, data_dir: str, output: str | None = None,
                          checkpoint: str | None = None, every: str | None = None) -> DataFrame:
    """Reads, distinct readers, first and last read per document, updated every batch.

    A stateful streaming aggregation keeps one running row per (document,
    reader) in the state store; in update mode each batch emits only the rows
    it changed. They are merged into the table ``readers``, from which the table
    ``documents`` is published; other sessions can read both after each batch
    (:func:`tessera.plans.current.read_published`).
    """
    output, checkpoint = _paths(spark, "stream-doc-popularity", output, checkpoint)
    readers, documents = f"{output}/readers", f"{output}/documents"
    merge_readers = _merging(readers, _upsert("doc_id", "user_id"))
    replace_documents = _merging(documents, lambda current, batch: batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_readers(batch, batch_id)
        replace_documents(
            read_published(batch.sparkSession, readers).groupBy("doc_id")
            .agg(F.sum("reads").alias("reads"), F.count("*").alias("readers"),
                 F.min("first_read").alias("first_read"), F.max("last_read").alias("last_read")), batch_id)

    per_reader = (readlogs.read_events(stream_table(spark, data_dir, "read_logs"))
                  .groupBy("doc_id", "user_id")
                  .agg(F.count("*").alias("reads"), F.min("event_time").alias("first_read"),
                       F.max("event_time").alias("last_read")))
    run_available(per_reader.writeStream.outputMode("update").foreachBatch(process), checkpoint, every)
    return read_published(spark, documents)


PARTIALS = "user_id string, reads long, batch int, event_day date"


def closed_days(spark: SparkSession, output: str) -> DataFrame:
    """``event_day, readers, reads`` of the days that :func:`stream_daily_readers_watermark` has closed."""
    emitted = spark.read.schema("event_day date, readers long, reads long, batch int").parquet(f"{output}/closed")
    return (emitted.groupBy("event_day").agg(F.max_by(F.struct("readers", "reads"), "batch").alias("v"))
            .select("event_day", "v.*"))


def stream_daily_readers_watermark(spark: SparkSession, data_dir: str, output: str | None = None,
                                   checkpoint: str | None = None, allowed_lateness_days: int = 2,
                                   every: str | None = None) -> DataFrame:
    """Distinct readers and reads per event day, dropping lines more than two folder days late.

    Lateness is judged by the folder day (``folder_day > event_day + 2`` is
    late), so the result does not depend on arrival order. Each batch writes
    its late lines to a side table and its on-time reads per (day, reader)
    as partials partitioned by event day; no state is rewritten. A day is
    emitted to ``closed`` by the first batch after which a folder more than two
    days later is known. Should an older folder with on-time lines arrive after
    that, its batch emits the day again; the latest batch of a day counts
    (:func:`closed_days`).
    """
    output, checkpoint = _paths(spark, "stream-daily-readers", output, checkpoint)
    late, partials, seen, closed = (f"{output}/{n}" for n in ("late", "partials", "seen", "closed"))
    limit = allowed_lateness_days

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ev = readlogs.read_events(batch).persist()
        try:
            on_time = F.col("folder_day") <= F.date_add("event_day", limit)
            ev.where(~on_time).write.mode("overwrite").parquet(f"{late}/batch={batch_id}")
            (ev.where(on_time).groupBy("event_day", "user_id").agg(F.count("*").alias("reads"))
             .write.mode("overwrite").partitionBy("event_day").parquet(f"{partials}/batch={batch_id}"))
            ev.agg(F.max("folder_day").alias("newest")).write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
            history = session.read.schema("newest date, batch int").parquet(seen)
            before = history.where(F.col("batch") < batch_id).agg(F.max("newest")).first()[0]
            now = history.agg(F.max("newest")).first()[0]
            # Days that this batch closes, and closed ones to which it adds reads.
            last_day = F.date_add("event_day", limit)
            changed = (F.max("batch") == batch_id) | F.coalesce(F.max(last_day) >= F.lit(before), F.lit(True))
            newly = (session.read.schema(PARTIALS).parquet(partials).where(last_day < F.lit(now))
                     .groupBy("event_day").agg(F.count_distinct("user_id").alias("readers"),
                                               F.sum("reads").alias("reads"), changed.alias("changed"))
                     .where("changed").drop("changed"))
            newly.write.mode("overwrite").parquet(f"{closed}/batch={batch_id}")
        finally:
            ev.unpersist()

    run_available(stream_table(spark, data_dir, "read_logs").writeStream.foreachBatch(process), checkpoint, every)
    per_reader = (spark.read.schema(PARTIALS).parquet(partials)
                  .groupBy("event_day", "user_id").agg(F.sum("reads").alias("reads")))
    return per_reader.groupBy("event_day").agg(F.count("*").alias("readers"),
                                               F.sum("reads").cast("bigint").alias("reads"))


def stream_score_profiles(spark: SparkSession, data_dir: str, output: str | None = None,
                          checkpoint: str | None = None, model_id: str = RAW_MODEL, every: str | None = None) -> DataFrame:
    """Score valid profile records with a saved logistic model as snapshot files arrive.

    Each batch writes its predictions and quarantined records to folders named
    by batch id, so a replayed batch overwrites its own output: every record
    is scored exactly once.
    """
    output, checkpoint = _paths(spark, "stream-score-profiles", output, checkpoint)
    model = saved_model(spark, data_dir, model_id).require_kind("logistic").check_width(PROFILE_WIDTH)

    def process(batch: DataFrame, batch_id: int) -> None:
        c = prof.classify_records(batch).persist()
        try:
            scored = model.transform(c.where(F.col("reason").isNull()))
            (scored.select("snapshot", "id", "label", "score", "prediction")
             .write.mode("overwrite").parquet(f"{output}/predictions/batch={batch_id}"))
            (c.where(F.col("reason").isNotNull()).select("snapshot", "key", "value", "reason")
             .write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}"))
        finally:
            c.unpersist()

    source = stream_table(spark, data_dir, "profile_records").select("key", "value", "snapshot")
    run_available(source.writeStream.foreachBatch(process), checkpoint, every)
    return spark.read.parquet(f"{output}/predictions").select("snapshot", "id", "label", "score", "prediction")


def stream_profile_upsert(spark: SparkSession, data_dir: str, output: str | None = None,
                          checkpoint: str | None = None, period: str = "month",
                          max_files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Keep the current-profile table up to date as snapshot records stream in.

    The state store holds each user's winning record (latest snapshot, then
    smallest value and key), so a record of an older snapshot arriving later
    changes nothing. Each batch merges the users whose winner changed into the
    published table at ``output``, which other sessions can read at any time.
    """
    output, checkpoint = _paths(spark, "stream-profile-upsert", output, checkpoint)
    source = (stream_table(spark, data_dir, "profile_records", max_files_per_trigger)
              .where(F.col("period") == period)
              .select("key", "value", "snapshot"))
    valid = prof.classify_records(source).where(F.col("reason").isNull())
    order = F.struct((-F.col("snapshot").cast("bigint")).alias("s"), F.col("value"), F.col("key"))
    winners = (valid.groupBy("id")
               .agg(F.min_by(F.struct("snapshot", "label", "features"), order).alias("w"))
               .select("id", "w.snapshot", "w.label", "w.features"))
    merge = _merging(output, _upsert("id"))
    run_available(winners.writeStream.outputMode("update").foreachBatch(merge), checkpoint, every)
    return read_published(spark, output)

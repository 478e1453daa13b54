"""Streaming jobs over arriving tables.

Every job reads its source with ``readStream``, keeps its progress in a checkpoint location
and applies each micro-batch through ``foreachBatch`` with writes keyed by the batch id, so a
replayed batch overwrites its own output: after a stop and restart nothing is lost and nothing
is applied twice. ``run_until_caught_up`` drives a query with the ``availableNow`` trigger,
processing everything present and stopping, which is how a scheduled job runs.

A micro-batch takes files up to a size, however many they are, and only stores its rows. Tables that
depend on earlier rows, too, are brought up to date once the stream has caught up, so that the work
does not grow with the number of batches. If a run ends before that, the next one does it.

Periods are kept current by :mod:`faultscope.streaming.live_periods`, which reads only what lies near
new rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators import detectors, periods, reports
from faultscope.operators.keys import BROADCAST_BYTES, join_on, small_table, table_bytes
from faultscope.operators.ordinal import time_micros
from faultscope.plans.merge import DEFAULT_BUCKETS, key_bucket, merge_stored, store_deliveries
from faultscope.plans.storage import exists, is_file, read_written, stored, write_table
from faultscope.schemas import GROUP, KEY, SCORES
from faultscope.sources.csv_files import UPLOAD_READINGS, read_uploads
from faultscope.streaming import live_periods

STREAM_BATCH_BYTES = 1 << 30


def _stream_path(spark: SparkSession, path: str) -> str:
    """The streaming file source lists a folder or a glob; a single file is given as a glob
    that matches exactly that file."""
    if is_file(spark, path):
        folder, name = os.path.split(path)
        return os.path.join(folder, name[:-1] + "[" + name[-1] + "]")
    return path


def source_stream(spark: SparkSession, path: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
    """A streaming read of the Parquet files at ``path`` (a folder, glob or single file) with
    their batch schema; new files arriving later are picked up by later micro-batches. A batch
    holds files of up to ``batch_bytes`` together, and at least one."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(_stream_path(spark, path))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start the query, process all available input in micro-batches, and stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------------------- summaries


def stream_detection_summary(spark: SparkSession, scores_path: str, out_dir: str) -> DataFrame:
    """Per-detector flag counts kept by a stateful streaming aggregation; the final table adds
    the total row and percentages exactly as the batch detection summary does."""
    counts_path = os.path.join(out_dir, "counts")
    stream = source_stream(spark, scores_path).groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_anomaly").alias("n_flagged")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    run_until_caught_up(stream.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(out_dir, "_checkpoint"))
    counts = read_written(spark, counts_path, "algorithm string, n_rows long, n_flagged long")
    agg = counts.rollup("algorithm").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_flagged").cast("long").alias("n_flagged"),
        F.grouping("algorithm").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(None).cast("string")).otherwise(F.col("algorithm")).alias("algorithm"),
        "n_rows",
        "n_flagged",
        (F.lit(100.0) * F.col("n_flagged") / F.col("n_rows")).alias("pct_flagged"),
    )


# ---------------------------------------------------------------------------- periods


TAGGED_ROWS = "series_id string, signal string, algorithm string, timestamp_start timestamp_ntz, score double"
READING_ROWS = "series_id string, signal string, algorithm string, timestamp timestamp_ntz, value double"
VALUE_COUNTS = "series_id string, signal string, _v double, _c long, bucket int, batch_id long"
STATISTICS = "series_id string, signal string, n_values long, med double, mad double, batch_id long"


def stream_score_periods(
    spark: SparkSession,
    scores_path: str,
    out_dir: str,
    k: int = 3,
    n: int = 5,
    score_threshold: float = 1.0,
    buckets: int = DEFAULT_BUCKETS,
    block_days: int = 7,
) -> DataFrame:
    """Anomaly periods maintained as point scores arrive.

    Late rows split, extend, join or remove earlier periods; only the blocks of ``block_days`` days
    near new rows are read again. The table is written to ``periods``.
    """
    periods.check_k_n(k, n)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*GROUP, "timestamp_start", "score")
        live_periods.store_rows(rows, out_dir, batch_id, "timestamp_start", block_days, buckets)

    run_until_caught_up(source_stream(spark, scores_path).writeStream.foreachBatch(store), os.path.join(out_dir, "_checkpoint"))
    new = live_periods.new_batches(spark, out_dir)
    if new is not None:
        live_periods.update_parts(spark, TAGGED_ROWS, lambda near: near, out_dir, new, k, n, score_threshold, block_days)
    return live_periods.publish(spark, out_dir)


def _update_statistics(spark: SparkSession, out_dir: str, new: live_periods.Batches) -> tuple[DataFrame, DataFrame]:
    """``(statistics, moved)``: the latest robust statistics of all keys, those of keys in new batches
    fitted over all their values so far, and the keys whose statistics changed by this."""
    counts = read_written(spark, os.path.join(out_dir, "value_counts"), VALUE_COUNTS)
    keys = small_table(counts.where(F.col("batch_id") > new.done).select(*KEY, "bucket").distinct())
    touched = [r.bucket for r in keys.select("bucket").distinct().collect()]  # at most ``buckets`` small integers
    history = join_on(counts.where(F.col("bucket").isin(touched)), keys.select(*KEY), KEY, "left_semi")
    summed = history.groupBy(*KEY, "_v").agg(F.sum("_c").alias("_c"))
    fitted = detectors.robust_stats_of_counts(stored(summed, "value_counts"))
    fitted.write.mode("overwrite").parquet(live_periods.batch_folder(out_dir, "statistics", new.last))

    known = read_written(spark, os.path.join(out_dir, "statistics"), STATISTICS).where(F.col("batch_id") <= new.last)
    earlier = known.where(F.col("batch_id") <= new.done).groupBy(*KEY).agg(F.max_by(F.struct("med", "mad"), "batch_id").alias("_old"))
    same = F.col("_old").eqNullSafe(F.struct("med", "mad"))
    moved = join_on(fitted, earlier, KEY, "left").where(~same).select(*KEY)
    latest = known.groupBy(*KEY).agg(F.max_by(F.struct("med", "mad"), "batch_id").alias("_now")).select(*KEY, "_now.*")
    return small_table(latest), small_table(moved)


def stream_fault_periods(
    spark: SparkSession, readings_path: str, out_dir: str, buckets: int = DEFAULT_BUCKETS, block_days: int = 7
) -> DataFrame:
    """Z-score fault periods maintained as readings arrive.

    Medians are exact and come from stored value counts. Where new readings leave a key's median and
    deviation as they were, only the blocks near them are scored again; where they move them, every
    score of the key changes and all its readings are.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*KEY, F.lit("zscore").alias("algorithm"), "timestamp", "value")
        live_periods.store_rows(rows, out_dir, batch_id, "timestamp", block_days, buckets)
        counts = detectors.present_value_counts(batch).withColumn("bucket", key_bucket(buckets))
        counts.write.mode("overwrite").parquet(live_periods.batch_folder(out_dir, "value_counts", batch_id))

    run_until_caught_up(source_stream(spark, readings_path).writeStream.foreachBatch(store), os.path.join(out_dir, "_checkpoint"))
    new = live_periods.new_batches(spark, out_dir)
    if new is not None:
        statistics, moved = _update_statistics(spark, out_dir, new)

        def scored(near: DataFrame) -> DataFrame:
            return detectors.tag(detectors.zscore_by(near, statistics), "zscore")

        live_periods.update_parts(spark, READING_ROWS, scored, out_dir, new, 3, 5, 2.0, block_days, moved)
    return live_periods.publish(spark, out_dir)


# ---------------------------------------------------------------------------- scores against a baseline

BASELINE = "series_id string, signal string, n_values long, med double, mad double"


def fit_baseline(readings: DataFrame, table_dir: str, version: str) -> DataFrame:
    """The robust statistics of ``readings`` per key, stored as ``version``: fitted once and never changed."""
    path = os.path.join(table_dir, f"version={version}")
    if not exists(readings.sparkSession, os.path.join(path, "_SUCCESS")):
        write_table(detectors.robust_stats(readings), path)
    return read_written(readings.sparkSession, path, BASELINE)


def stream_baseline_scores(
    spark: SparkSession, readings_path: str, out_dir: str, since: str, threshold: float = 3.5, version: str = "first"
) -> DataFrame:
    """Score readings that arrive from ``since`` on by the robust statistics of all earlier ones.

    A reading is scored on its own as soon as it arrives, so neither order nor batching matter, and no
    score is revised. Statistics and scores are kept per ``version``: a restart goes on with
    the statistics that it began with, a new version fits them again and scores all its rows anew.
    """
    arrived = F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    baseline = fit_baseline(spark.read.parquet(readings_path).where(~arrived), os.path.join(out_dir, "baseline"), version)
    if table_bytes(baseline) <= BROADCAST_BYTES:
        baseline = F.broadcast(baseline)
    scores = detectors.zscore_by(source_stream(spark, readings_path).where(arrived), baseline.select(*KEY, "med", "mad"), threshold)
    # The file sink lists the files of each finished batch, so a batch that is repeated counts once.
    table = os.path.join(out_dir, "scores", version)
    run_until_caught_up(scores.writeStream.format("parquet").option("path", table), os.path.join(out_dir, "_checkpoint", version))
    return read_written(spark, table, SCORES)


# ---------------------------------------------------------------------------- ingestion


def readings_stream_ingest(
    spark: SparkSession,
    readings_path: str,
    out_dir: str,
    max_delay_hours: float = 24,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Deliveries as a stream: late rows (delivered more than ``max_delay_hours`` after
    measurement) go to a quarantine table, the others are merged into the current readings
    table (latest delivery wins, deliveries counted)."""
    table_dir = os.path.join(out_dir, "table")
    quarantine = os.path.join(out_dir, "quarantine")
    limit_us = int(round(max_delay_hours * 3600 * 1_000_000))

    def apply(batch: DataFrame, batch_id: int) -> None:
        late = (time_micros("received_at") - time_micros("timestamp")) > F.lit(limit_us)
        batch.where(late).write.mode("overwrite").parquet(os.path.join(quarantine, f"batch_id={batch_id}"))
        store_deliveries(batch.where(~late), table_dir, f"s{batch_id}", buckets)

    run_until_caught_up(source_stream(spark, readings_path).writeStream.foreachBatch(apply), os.path.join(out_dir, "_checkpoint"))
    return merge_stored(spark, table_dir, buckets)


def csv_stream_ingest(spark: SparkSession, files_path: str, out_dir: str) -> DataFrame:
    """Uploaded CSV files as a stream: each micro-batch of files is read by layout; readings
    and rejects are written per batch, so a restart resumes after the last committed batch."""
    readings_dir = os.path.join(out_dir, "readings")
    rejected_dir = os.path.join(out_dir, "rejected")

    def apply(batch: DataFrame, batch_id: int) -> None:
        readings, rejected = read_uploads(batch)
        readings.write.mode("overwrite").parquet(os.path.join(readings_dir, f"batch_id={batch_id}"))
        rejected.write.mode("overwrite").parquet(os.path.join(rejected_dir, f"batch_id={batch_id}"))

    run_until_caught_up(source_stream(spark, files_path).writeStream.foreachBatch(apply), os.path.join(out_dir, "_checkpoint"))
    return read_written(spark, readings_dir, UPLOAD_READINGS)

"""Structured Streaming over landed JSON Lines backfill files.

The source is a folder of landed backfill files in Parquet form, one row per
line ``(file_name, line_no, line)``, with all lines of a backfill file inside
one landed file. The file source tracks processed files in the checkpoint,
so each landed file is read once across restarts.

Every sink here is a ``foreachBatch`` that writes the micro-batch's output
into a partition named after the batch id with dynamic partition overwrite.
A batch that is retried after a failure rewrites the same partition, so
nothing is written twice. Running reports keep per-batch partial
aggregates; the report is the combination of all partials, which is exact
for distinct counts (the partials keep the distinct keys) and needs no
watermark, so late lines are always counted.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.functions.casts import month_start, parse_timestamp, parse_typed
from hirescope.functions.json_fields import first_city, first_string_element
from hirescope.operators import feed
from hirescope.operators.marts import add_previous_change
from hirescope.operators.staging import first_per_key
from hirescope.schemas import FEED_LINES_SCHEMA, STAGED_POSTING_FIELDS
from hirescope.sources import sinks

BATCH_COL = "_batch"
#: Landed files per micro-batch: each is a task of its own, so a batch keeps a cluster busy.
FILES_PER_BATCH = 1000


def read_backfill_stream(
    spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH, text_files: bool = False
) -> DataFrame:
    """Stream the landed backfill files, ``files_per_batch`` files per micro-batch.

    With ``text_files`` they are the JSON Lines files themselves, named by their
    path; their lines have no number, as a large file is read in several parts.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if not text_files:
        return reader.schema(FEED_LINES_SCHEMA).parquet(landing)
    return reader.text(landing).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           first_batch_only: bool = False) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if first_batch_only:
        # The first batch runs at once; the next one would wait an hour.
        return writer.trigger(processingTime="1 hour").start()
    return writer.trigger(availableNow=True).start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to process everything and stop.

    Without ``timeout_s`` it waits as long as the backlog takes; with one, a
    query still running at the deadline is stopped and an error raised.
    """
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query as soon as its first micro-batch has committed, however long that takes."""
    while True:
        if query.exception() is not None:
            raise query.exception()
        if any(p.get("batchId") == 0 for p in query.recentProgress):
            query.stop()
            return
        time.sleep(0.2)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    sinks.write_partitions(df.withColumn(BATCH_COL, F.lit(batch_id)), path, BATCH_COL)


# ---------------------------------------------------------------------------
# Incremental ingest into the raw history.


def stream_load_id(name: str, batch_id: int) -> str:
    """Load id of a micro-batch; a retried batch gets the same id."""
    return f"{name}-{batch_id:010d}"


def ingest_batch(batch: DataFrame, batch_id: int, history_root: str, quarantine_path: str,
                 name: str = "backfill") -> None:
    """Shape one micro-batch of lines and write it as one load of the raw history.

    The batch is read and parsed once, for both tables and the quarantine.
    """
    load = F.lit(stream_load_id(name, batch_id))
    extracted = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    is_posting = F.col("reason") == "posting"
    # A posting is stored by its fields, so only quarantined lines keep their text.
    lines = (
        feed.shape_lines(batch, every_line=True)
        .withColumn("line", F.when(~is_posting, F.col("line")))
        .drop("_text")
        .persist()
    )
    try:
        shaped = lines.filter(is_posting)
        none = F.lit(None).cast("string")
        postings = feed.raw_posting_rows(shaped, load, extracted, none, none)
        skills = feed.raw_skill_rows(shaped, load)
        sinks.append_raw(postings, skills, history_root)
        quarantined = feed.quarantine_lines(lines).withColumn("_load_id", load)
        sinks.write_partitions(quarantined, quarantine_path, "_load_id")
    finally:
        lines.unpersist()


def ingest_feed_stream(
    spark: SparkSession,
    landing: str,
    history_root: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    first_batch_only: bool = False,
    name: str = "backfill",
    text_files: bool = False,
) -> None:
    """Append landed backfill files to the raw history, each file once.

    Quarantined lines (blank or not a JSON object) go to
    ``<history_root>/quarantine``. With ``first_batch_only`` the stream stops
    after its first micro-batch; starting it again on the same checkpoint
    resumes with the next file. ``text_files`` reads ``.jsonl`` files as they are.
    """
    quarantine_path = os.path.join(history_root, "quarantine")
    stream = read_backfill_stream(spark, landing, files_per_batch, text_files)
    query = _start(
        stream,
        lambda df, bid: ingest_batch(df, bid, history_root, quarantine_path, name),
        checkpoint,
        first_batch_only,
    )
    if first_batch_only:
        stop_after_first_batch(query)
    else:
        run_to_end(query)


def history_counts(spark: SparkSession, history_root: str) -> DataFrame:
    """Rows written to the raw history: ``(posting_rows, skill_rows)``."""
    postings, skills = sinks.read_history(spark, history_root)
    p = postings.agg(F.count(F.lit(1)).alias("posting_rows"))
    s = skills.agg(F.count(F.lit(1)).alias("skill_rows"))
    return p.unpivot([], ["posting_rows"], "k", "v").unionByName(
        s.unpivot([], ["skill_rows"], "k", "v")
    )


def expected_counts(lines: DataFrame) -> DataFrame:
    """Rows a complete ingest of ``lines`` must write: ``(k, v)`` long form.

    Both counts come from one pass: each posting has one row that is its first
    skill or has no position.
    """
    skills = feed.split_skill_rows(feed.shape_lines(lines), ["_row_id"], keep_parents=True)
    counts = skills.agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("expected_posting_rows"),
        F.count("position").alias("expected_skill_rows"),
    )
    return counts.unpivot([], counts.columns, "k", "v")


# ---------------------------------------------------------------------------
# Running reports: per-batch partials, combined on read.


def run_partials(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    partial: Callable[[DataFrame], DataFrame],
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Maintain per-batch partial results of ``partial`` under ``out_path``."""
    stream = read_backfill_stream(spark, landing, files_per_batch)
    query = _start(stream, lambda df, bid: _write_batch(partial(df), out_path, bid), checkpoint)
    run_to_end(query)


def _posting_lines(batch: DataFrame) -> DataFrame:
    return feed.line_fields(batch).withColumn("_ts", parse_timestamp("date_posted"))


def daily_partial(batch: DataFrame) -> DataFrame:
    """Lines per (UTC posting day, id text) of one batch."""
    return (
        _posting_lines(batch)
        .groupBy(F.to_date("_ts").alias("posting_date"), "id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def daily_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("posting_date").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count_distinct("id").alias("ids")
    )


def skill_partial(batch: DataFrame) -> DataFrame:
    """Distinct (skill, id) pairs of one batch; NULL skills left out."""
    lines = feed.line_fields(batch)
    return (
        feed.split_skill_rows(lines, ["id"])
        .filter(F.col("skill").isNotNull())
        .select("skill", "id")
        .distinct()
    )


def skill_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("skill").agg(F.count_distinct("id").alias("ids"))


def company_partial(batch: DataFrame) -> DataFrame:
    """Lines per (organization, id) of one batch."""
    return (
        feed.line_fields(batch)
        .filter(F.col("organization").isNotNull())
        .groupBy("organization", "id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def company_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("organization").agg(
        F.count_distinct("id").alias("ids"), F.sum("lines").cast("bigint").alias("lines")
    )


def file_partial(batch: DataFrame) -> DataFrame:
    """Lines per file: all, postings, blank and malformed."""
    status = feed.line_status(F.col("line"))
    return batch.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == "posting").alias("postings"),
        F.count_if(status == "empty").alias("empty"),
        F.count_if(status == "malformed").alias("malformed"),
    )


def file_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("file_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["lines", "postings", "empty", "malformed"]]
    )


def week_of_file(file_name) -> F.Column:
    """The ``YYYY-MM-DD`` date in a backfill file's name: the week it covers, or NULL."""
    return F.regexp_extract(file_name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def late_partial(batch: DataFrame, max_days: int = 28) -> DataFrame:
    """Per file: posting lines posted over ``max_days`` before its week, and undated ones.

    A file without posting lines has a row of zeros.
    """
    week = week_of_file(F.col("file_name")).alias("week_start")
    lines = _posting_lines(batch).select("*", week)
    cutoff = F.date_sub("week_start", max_days).cast("timestamp")
    none = F.lit(0).cast("bigint")
    files = batch.select("file_name", week, none.alias("late"), none.alias("undated")).distinct()
    return files.unionByName(lines.groupBy("file_name", "week_start").agg(
        F.count_if(F.col("_ts") < cutoff).alias("late"),
        F.count_if(F.col("_ts").isNull()).alias("undated"),
    ))


def late_combine(partials: DataFrame) -> DataFrame:
    return partials.groupBy("file_name", "week_start").agg(
        F.sum("late").cast("bigint").alias("late"), F.sum("undated").cast("bigint").alias("undated")
    )


def monthly_partial(batch: DataFrame) -> DataFrame:
    return _posting_lines(batch).groupBy(month_start("_ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("monthly_job_count")
    )


def monthly_combine(partials: DataFrame) -> DataFrame:
    months = partials.groupBy("month_start").agg(
        F.sum("monthly_job_count").cast("bigint").alias("monthly_job_count")
    )
    return add_previous_change(
        months, "month_start", "monthly_job_count", "prev_month_count", "mom_percent_change"
    )


def _latest_order() -> list[F.Column]:
    return [
        F.col("_ts").desc_nulls_last(),
        F.col("file_name").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]


def _typed_lines(lines: DataFrame) -> DataFrame:
    """Posting lines typed like staged postings, keeping id text, file and line."""
    prepared = lines.withColumns(
        {
            "location_city": first_city(F.col("locations_raw")),
            "employment_type": first_string_element(F.col("employment_type")),
        }
    )
    return prepared.select(
        *[parse_typed(raw, typ).alias(name) for name, raw, typ in STAGED_POSTING_FIELDS
          if name != "_row_id"],
        "file_name",
        "line_no",
        "id",
    )


def latest_partial(batch: DataFrame) -> DataFrame:
    """The batch's latest line per non-NULL id, typed, with its file and line."""
    lines = _posting_lines(batch).filter(F.col("id").isNotNull())
    return _typed_lines(first_per_key(lines, ["id"], _latest_order()))


def upsert_latest(batch: DataFrame, batch_id: int, path: str) -> None:
    """Upsert a batch's latest lines into the current table under ``path``.

    Each batch writes the table anew, from the version before it, as a version
    named after the batch. A batch that is retried starts from the same version
    and so changes nothing, and readers keep theirs while it runs.
    """
    updates = latest_partial(batch)
    order = [
        F.col("date_posted").desc_nulls_last(),
        F.col("file_name").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    ]
    before = _newest_version(_latest_versions(batch.sparkSession, path).filter(F.col(BATCH_COL) < batch_id))
    _write_batch(first_per_key(before.unionByName(updates), ["id"], order), path, batch_id)


def _latest_versions(spark: SparkSession, path: str) -> DataFrame:
    types = [(name, typ) for name, _, typ in STAGED_POSTING_FIELDS if name != "_row_id"]
    columns = [*types, ("file_name", "string"), ("line_no", "bigint"), ("id", "string"), (BATCH_COL, "bigint")]
    schema = ", ".join(f"{name} {typ}" for name, typ in columns)
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(BATCH_COL).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _newest_version(versions: DataFrame) -> DataFrame:
    newest = versions.agg(F.max(BATCH_COL)).first()[0]
    return versions.filter(F.col(BATCH_COL) == F.lit(newest)).drop(BATCH_COL)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The current table: the latest line of each id, typed, with its file and number."""
    return _newest_version(_latest_versions(spark, path)).drop("id")


def stream_latest(
    spark: SparkSession, landing: str, path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Bring the current table under ``path`` up to date with the landed files."""
    stream = read_backfill_stream(spark, landing, files_per_batch)
    run_to_end(_start(stream, lambda df, bid: upsert_latest(df, bid, path), checkpoint))

"""Applying supplier-name corrections as they arrive on a stream.

The corrected notes live in a Parquet table partitioned by a hash bucket of
``note_id``.  Each micro-batch picks its winning request per note, then merges
into the table by note id, rewriting only the buckets it touches (dynamic
partition overwrite, staged through a separate folder so a table is never
overwritten while it is read).  The staging folder of a stream's batch is named
by the batch id inside the stream's checkpoint: if the driver stops while the
staged buckets replace the table's, the replayed batch finds the complete
staged copy and redoes the swap from it instead of reading a half-swapped
table.

The table keeps, per note, the ``requested_at`` and ``request_id`` of the
request that last decided its name.  A request replaces the name only when it
is newer by that order, so the result does not depend on arrival order or on
how requests fall into micro-batches, and replaying a micro-batch after a
failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slipyard import schemas
from slipyard.operators.renames import latest_rename
from slipyard.session import work_dir
from slipyard.sources import sinks

BUCKETS = 64

TABLE = ("note_id string, note_number string, supplier_name string, received_on date, "
         "entered_at timestamp, rename_at timestamp, rename_id bigint, bucket int")


def bucket_of(note_id: str = "note_id", buckets: int = BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(note_id)), F.lit(buckets)).cast("int")


def init_table(spark: SparkSession, notes: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Create the corrected-notes table from the stored notes, once.

    A copy that was cut short has no success marker and is written again.
    """
    if sinks.table_exists(spark, f"{path}/_SUCCESS"):
        return
    (notes.select(*schemas.NOTES.fieldNames(),
                  F.lit(None).cast("timestamp").alias("rename_at"),
                  F.lit(None).cast("bigint").alias("rename_id"),
                  bucket_of("note_id", buckets).alias("bucket"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    # Overwriting by partition leaves no success marker of its own.
    sinks.mark_finished(spark, path)


def check_buckets(spark: SparkSession, path: str, buckets: int) -> None:
    """Refuse a bucket count other than the table's, which would miss the notes to correct."""
    some = spark.read.schema(TABLE).parquet(path).select("note_id", "bucket").limit(100)
    if some.where(F.col("bucket") != bucket_of("note_id", buckets)).count():
        raise ValueError(f"the notes table at {path} was not created with {buckets} buckets")


def merge_requests(spark: SparkSession, requests: DataFrame, path: str,
                   buckets: int = BUCKETS, stage: str | None = None) -> None:
    """Merge one batch of requests into the table at ``path`` by note id.

    The merged buckets are first written to ``stage`` (a fresh work folder by
    default).  When ``stage`` already holds a complete merge, left by an earlier
    attempt at the same batch, the swap is redone from it.  A staging folder
    written by this call is deleted once the swap is done.
    """
    if stage is not None and sinks.table_exists(spark, f"{stage}/_SUCCESS"):
        _swap(spark, stage, path)
        return
    win = latest_rename(requests).withColumn("bucket", bucket_of("note_id", buckets))
    touched = [r.bucket for r in win.select("bucket").distinct().collect()]
    if not touched:
        return
    current = spark.read.schema(TABLE).parquet(path).where(F.col("bucket").isin(touched))
    w = win.select("note_id", F.col("new_name").alias("_name"),
                   F.col("requested_at").alias("_at"), F.col("request_id").alias("_id"))
    joined = current.join(w, "note_id", "left")
    newer = F.col("_at").isNotNull() & (
        F.col("rename_at").isNull()
        | (F.struct("_at", "_id") > F.struct("rename_at", "rename_id")))
    merged = joined.select(
        "note_id", "note_number",
        F.when(newer, F.col("_name")).otherwise(F.col("supplier_name")).alias("supplier_name"),
        "received_on", "entered_at",
        F.when(newer, F.col("_at")).otherwise(F.col("rename_at")).alias("rename_at"),
        F.when(newer, F.col("_id")).otherwise(F.col("rename_id")).alias("rename_id"),
        "bucket")
    stage = stage or work_dir(spark, "rename-merge")
    merged.write.mode("overwrite").partitionBy("bucket").parquet(stage)
    _swap(spark, stage, path)
    sinks.delete_own_folder(spark, stage)


def _swap(spark: SparkSession, stage: str, path: str) -> None:
    """Replace the table's buckets with those staged (dynamic partition overwrite)."""
    (spark.read.schema(TABLE).parquet(stage).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def start(requests: DataFrame, table: str, checkpoint: str, buckets: int = BUCKETS,
          available_now: bool = True) -> StreamingQuery:
    """Stream correction requests into the corrected-notes table at ``table``.

    ``buckets`` must be the count the table was created with.
    """
    check_buckets(requests.sparkSession, table, buckets)

    def run(batch: DataFrame, epoch_id: int) -> None:
        stage = f"{checkpoint.rstrip('/')}/merge/batch={epoch_id}"
        merge_requests(batch.sparkSession, batch, table, buckets, stage)

    writer = (requests.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def corrected_notes(spark: SparkSession, table: str) -> DataFrame:
    """The corrected notes, with the stored note columns."""
    return spark.read.schema(TABLE).parquet(table).select(*schemas.NOTES.fieldNames())


def apply_renames_stream(spark: SparkSession, tables_dir: str, target: str | None = None,
                         files_per_batch: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Read the correction requests as a stream and merge them into the notes table.

    The notes table is created from the stored notes under ``target`` (a fresh
    folder in the shared work area by default); the stream's checkpoint sits
    beside it, so calling again with the same target resumes.
    """
    from slipyard.sources import tables
    target = (target or work_dir(spark, "renames-stream")).rstrip("/")
    table = f"{target}/notes"
    init_table(spark, tables.scan_notes(spark, tables_dir), table, buckets)
    reader = spark.readStream.schema(schemas.RENAME_REQUESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may be one file or a folder of files.
    stream = reader.parquet(f"{tables_dir.rstrip('/')}/bl_rename_requests.parque[t]")
    start(stream, table, f"{target}/checkpoint", buckets).awaitTermination()
    return corrected_notes(spark, table)

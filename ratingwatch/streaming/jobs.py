"""Structured Streaming forms of ingestion, drift monitoring and batch scoring.

Each stream reads Parquet files as they arrive (a folder or a glob), keeps
its progress in a checkpoint folder, and hands every micro-batch to
``foreachBatch``.  The writes inside are keyed so that a replayed
micro-batch rewrites the same partitions instead of adding rows:

* ingestion replaces the batch's buffer partition and upserts the log;
* drift keeps the running histogram as streaming state (one row per rating
  value, no watermark, so no late row is dropped) and records each
  trigger's check rows under its epoch before appending them to the log;
* scoring measures every batch that got rows over all its rows, so neither
  the trigger boundaries nor a replay matter.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingwatch import schemas
from ratingwatch.functions import batch_no
from ratingwatch.operators import drift, scoring
from ratingwatch.plans import jobs
from ratingwatch.sources.store import Store

_FILE_NAME = re.compile(r"batch_w(\d+)\.parquet")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- ingestion ----------------------------------------------------------

def stream_ingest(spark: SparkSession, source: str, store: Store, checkpoint: str,
                  available_now: bool = True, clock=_now):
    """Ingest each arriving batch file once, as ``ingest_batch`` does, at the trigger's time.

    The file name comes from the ``file_name`` column when the files carry
    it, else from the file's path.  A trigger takes every part file that has
    arrived and loads each batch file among them whole, once, in batch-number
    order; of parts that arrive later, the earlier ones are remembered.
    """
    from_path = F.regexp_extract(F.col("_metadata.file_path"), r"(batch_w[0-9]+\.parquet)", 1)

    def named(src: DataFrame, *more: F.Column) -> DataFrame:
        return src.select(*[c for c in schemas.INCOMING_RATINGS.fieldNames() if c != "file_name"],
                          F.coalesce(F.col("file_name"), from_path).alias("file_name"), *more)

    arriving = spark.readStream.schema(schemas.INCOMING_RATINGS).parquet(source)
    rows = named(arriving, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"))

    def each(batch: DataFrame, epoch: int) -> None:
        as_of = clock()
        found = batch.select("file_name", "path", "modified").distinct().collect()
        loaded = {r["file_name"]: r["paths"] or [] for r in store.read_or_empty("stream_files").collect()}
        deliveries: dict[int, tuple[str, str, set[str]]] = {}
        # Of several deliveries of one batch file the latest counts.
        for name, path, _ in sorted((r for r in found if r["file_name"]), key=lambda r: (r["modified"], r["path"])):
            number = _FILE_NAME.search(name)
            if not number:
                continue
            n, folder = int(number[1]), path.rsplit("/", 1)[0]
            # A file or folder named like the batch is the delivery; else all parts in the same folder are.
            inside = re.match(rf"(.*/{re.escape(name)})(/|$)", path)
            home = inside[1] if inside else folder
            if n not in deliveries or deliveries[n][:2] != (name, home):
                deliveries[n] = name, home, set() if inside else {p for p in loaded.get(name, []) if p.rsplit("/", 1)[0] == folder}
            deliveries[n][2].add(home if inside else path)
        done = []
        for n, (name, _, paths) in sorted(deliveries.items()):
            whole = named(spark.read.schema(schemas.INCOMING_RATINGS).parquet(*sorted(paths)))
            jobs.ingest_rows(store, whole.filter(F.col("file_name") == name), n, as_of)
            done.append((name, f"batch_w{n}", int(epoch), as_of, sorted(paths)))
        if done:
            store.replace_partitions("stream_files", spark.createDataFrame(done, schemas.STREAM_FILES))

    return _run(rows.writeStream.foreachBatch(each), checkpoint, available_now)


def ingested_rows(store: Store) -> DataFrame:
    """Buffer rows of every batch the ingestion stream has loaded."""
    files = store.read_or_empty("stream_files").select("batch_id").distinct()
    return store.read("ratings_buffer").join(files, "batch_id", "left_semi") \
        .select(*schemas.RATINGS_BUFFER.fieldNames())


# ---- drift --------------------------------------------------------------

def stream_drift(spark: SparkSession, source: str, baseline: DataFrame, store: Store, checkpoint: str,
                 min_count: int = drift.MIN_COUNT, available_now: bool = True, clock=_now):
    """Running rating histogram of the arriving buffer rows; three check rows after each trigger."""
    base_hist = store.stage(baseline.groupBy(F.col("rating").alias("value"))
                            .agg(F.count(F.lit(1)).alias("nb")))
    src = spark.readStream.schema(schemas.RATINGS_BUFFER).parquet(source)
    running = src.groupBy(F.col("rating").alias("value")).agg(F.count(F.lit(1)).alias("nc"))

    def each(current: DataFrame, epoch: int) -> None:
        as_of = clock()
        # Read in any case: Spark rejects a trigger whose state was never computed.
        cur = store.stage(current.select(F.col("value").alias("_v"), "nc"))
        hist = (base_hist.join(cur, base_hist["value"].eqNullSafe(cur["_v"]), "full")
                .select(F.coalesce("value", "_v").alias("value"),
                        F.coalesce("nb", F.lit(0)).cast("long").alias("nb"),
                        F.coalesce("nc", F.lit(0)).cast("long").alias("nc")))
        # A replayed trigger reuses the rows it recorded, and only ids that
        # are not in the log yet are appended, so each trigger lands once.
        recorded = store.read_or_empty("stream_checks").filter(F.col("epoch") == epoch)
        if recorded.take(1):
            rows = recorded.drop("epoch")
        else:
            report = drift.report_from_statistics(drift.histogram_statistics(hist), min_count=min_count)
            rows = store.stage(drift.drift_alert_rows(report, store.read_or_empty("drift_alerts"), as_of))
            if not rows.take(1):
                return
            store.replace_partitions("stream_checks", rows.withColumn("epoch", F.lit(int(epoch))), staged=True)
        missing = store.stage(rows.join(store.read_or_empty("drift_alerts").select("id"), "id", "left_anti"))
        if missing.take(1):
            store.append("drift_alerts", missing, staged=True)

    return _run(running.writeStream.outputMode("complete").foreachBatch(each), checkpoint, available_now)


def last_checks(store: Store) -> DataFrame:
    """The check rows emitted by the stream's latest trigger."""
    checks = store.read_or_empty("stream_checks")
    latest = checks.agg(F.max("epoch").alias("epoch"))
    return (checks.join(latest, "epoch")
            .select("feature_name", "drift_score", "threshold", "alert_triggered", "notes")
            .orderBy(F.when(F.col("feature_name") == drift.FEATURE_KS, 1)
                     .when(F.col("feature_name") == drift.FEATURE_MEAN, 2).otherwise(3)))


# ---- scoring ------------------------------------------------------------

def stream_score(spark: SparkSession, source: str, replies: DataFrame, store: Store, checkpoint: str,
                 batch_ids: list[str], expected_mae: float = scoring.EXPECTED_MAE,
                 expected_rmse: float = scoring.EXPECTED_RMSE, tol: float = scoring.TOLERANCE,
                 available_now: bool = True):
    """Score the given batches as their rows arrive; keep per-batch metrics; store predictions.

    A trigger only tells which batches got rows: each is measured over all its
    rows in ``source``.  Over the store's own buffer, the files that a
    write-back adds are therefore not counted again, and as they change
    nothing, the stream comes to rest.
    """
    src = (spark.readStream.schema(schemas.RATINGS_BUFFER).parquet(source)
           .filter(F.col("batch_id").isin(batch_ids)).select("batch_id"))

    def each(arrived: DataFrame, epoch: int) -> None:
        ids = [r[0] for r in arrived.distinct().collect()]
        if not ids:
            return
        rows = spark.read.schema(schemas.RATINGS_BUFFER).parquet(source)
        metrics = store.stage(scoring.score_batch(rows, replies, ids, expected_mae, expected_rmse, tol))
        store.replace_partitions("batch_metrics", metrics, staged=True)
        jobs.score_batches(store, ids, expected_mae, expected_rmse, tol)

    return _run(src.writeStream.foreachBatch(each), checkpoint, available_now)


def batch_metrics(store: Store) -> DataFrame:
    return (store.read_or_empty("batch_metrics")
            .select(*schemas.BATCH_METRICS.fieldNames())
            .orderBy(batch_no("batch_id").asc_nulls_last(), "batch_id"))


def checkpoint_for(store: Store, folder: str, name: str) -> str:
    """Checkpoint location of a buffer stream for the store's current generation.

    Every promotion of the buffer into the working set starts a generation;
    a stream started after it gets a new checkpoint (and so rebuilds its
    state from the emptied buffer against the new baseline), while the old
    checkpoint stays where it was.
    """
    return f"{folder.rstrip('/')}/{name}-{store.generation('ratings_buffer') or 'initial'}"


def file_glob(path: str) -> str:
    """A glob that matches exactly one delivered file, for a file stream over a single table file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"

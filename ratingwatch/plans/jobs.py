"""Jobs that change tables: loads, ingestion, scoring, monitoring, decisions, retention.

Every job takes a :class:`Store` and explicit parameters (``as_of`` above
all, so that a rerun repeats), writes only what it changes, and returns
what it wrote as a DataFrame read back from storage.  Repeating a job is
safe: batch loads replace their partition, log merges are keyed by batch
id, a promotion overwrites its own load-tag partition and an archive merge
is keyed by alert id.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratingwatch import schemas
from ratingwatch.functions import as_of_literal
from ratingwatch.operators import decisions, drift, features, ingest, logs, ordering, profiles, quality, recommender, scoring
from ratingwatch.schemas import RATING_COLS
from ratingwatch.session import new_work_dir
from ratingwatch.sources.files import write_csv
from ratingwatch.sources.store import Store, conform


def _ts(as_of) -> _dt.datetime:
    return _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def _is(col: str, value: str) -> F.Column:
    return F.coalesce(F.col(col) == value, F.lit(False))


# ---- tables -------------------------------------------------------------

def init_tables(store: Store) -> DataFrame:
    """Create the buffer and the four logs empty where absent; keep existing rows."""
    rows = []
    for name in schemas.LOG_TABLES:
        if not store.exists(name):
            store.clear(name)
        rows.append((name, store.read(name).count(), len(schemas.schema_of(name).fields)))
    return store.spark.createDataFrame(rows, "table_name string, n_rows long, n_columns int")


def initial_load(store: Store, raw_ratings: DataFrame, raw_movies: DataFrame, as_of,
                 n: int = 1_000_000, ratio: float = 0.7) -> DataFrame:
    """Keep the newest n ratings, split them by time, and (re)build the working tables."""
    split = ordering.newest_split(raw_ratings, n, ratio).withColumn("loaded_at", as_of_literal(as_of))
    store.replace("ratings", split, staged=True)
    store.replace("movies", raw_movies, staged=True)
    store.clear("ratings_buffer")
    for name in schemas.LOG_TABLES:
        if name != "ratings_buffer" and not store.exists(name):
            store.clear(name)
    return store.read("ratings")


# ---- ingestion ----------------------------------------------------------

@dataclass
class IngestResult:
    batch_id: str
    rows: DataFrame
    quarantined: int
    verify: DataFrame


def ingest_batch(store: Store, n: int, as_of) -> IngestResult:
    """Load the arrived file batch_w{n}.parquet (rows of incoming_ratings with that file name).

    A file that hasn't arrived raises FileNotFoundError and changes nothing.
    """
    ingest.check_batch_types(store.stored_schema("incoming_ratings"))
    rows = ingest.batch_file(store.read("incoming_ratings"), n)
    if not rows.take(1):
        raise FileNotFoundError(f"{ingest.batch_name(n)}.parquet has not arrived")
    return ingest_rows(store, rows, n, as_of)


def ingest_rows(store: Store, rows: DataFrame, n: int, as_of) -> IngestResult:
    """Stamp one batch file's rows, quarantine foreign rows, replace the batch, upsert the log.

    Rows whose batch id is not exactly 'batch_w{n}' after stamping are kept
    aside with their file name.  A repeated load replaces the batch's
    partition, so it changes nothing.
    """
    bid = ingest.batch_name(n)
    stamped = store.stage(ingest.stamp_batch(rows, n, as_of, keep_file_name=True))
    accepted = (stamped.filter(_is("batch_id", bid)).drop("file_name")
                .withColumn("predicted_rating", F.lit(None).cast("double")))
    rejected = stamped.filter(~_is("batch_id", bid))
    n_rejected = rejected.count()
    if n_rejected:
        store.replace_partitions("quarantine", rejected,
                                 keep=~_is("file_name", f"{bid}.parquet"), staged=True)
    else:
        # A corrected file leaves none of its earlier rejected rows behind.
        kept = store.read_or_empty("quarantine")
        if kept.filter(_is("file_name", f"{bid}.parquet")).take(1):
            store.drop_partition("quarantine", f"{bid}.parquet")
    if not store.has("ratings_buffer"):
        store.replace("ratings_buffer", store.read_or_empty("ratings_buffer").filter(~_is("batch_id", bid)).unionByName(accepted))
    elif accepted.take(1):
        store.replace_partitions("ratings_buffer", accepted, staged=True)
    elif store.read("ratings_buffer").filter(F.col("batch_id") == bid).take(1):
        # Nothing accepted: the batch's old rows must still go.
        store.drop_partition("ratings_buffer", bid)
    stored = store.read("ratings_buffer").filter(F.col("batch_id") == bid)
    entries = stored.agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(bid).alias("batch_id"), "record_count", F.lit("completed").alias("status"))
    log = logs.upsert_ingestion_log(store.read_or_empty("ingestion_metadata"), entries, as_of)
    store.replace("ingestion_metadata", log)
    verify = profiles.verify_batch(stored, store.read("ingestion_metadata")) \
        .filter(F.col("batch_id") == bid)
    return IngestResult(bid, stored, n_rejected, verify)


def ingest_file(store: Store, path: str, as_of) -> IngestResult:
    """Load a data set named ``batch_w{n}.parquet``, a file or a folder; an absent one raises FileNotFoundError."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    number = re.fullmatch(r"batch_w(\d+)\.parquet", name)
    if not number:
        raise ValueError(f"{name} is not named batch_w{{n}}.parquet")
    try:
        rows = store.spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(path) from exc
        raise
    ingest.check_batch_types(rows.schema)
    return ingest_rows(store, conform(rows, schemas.BATCH_FILE).withColumn("file_name", F.lit(name)), int(number[1]), as_of)


def ingest_next_batch(store: Store, as_of, last: int = 8) -> tuple[int | None, DataFrame]:
    """Ingest the lowest missing weekly batch if its file has arrived; else write nothing."""
    nxt = ingest.next_batch(store.read_or_empty("ratings_buffer"), last).first()
    n = nxt["next_n"] if nxt else None
    empty = store.spark.createDataFrame([], schemas.RATINGS_BUFFER)
    if n is None:
        return None, empty
    if not ingest.batch_file(store.read("incoming_ratings"), n).take(1):
        return n, empty
    return n, ingest_batch(store, n, as_of).rows


def upsert_ingestion_log(store: Store, as_of) -> DataFrame:
    """Merge the buffer's per-batch counts into the load log."""
    entries = ingest.buffer_entries(store.read("ratings_buffer"))
    merged = logs.upsert_ingestion_log(store.read_or_empty("ingestion_metadata"), entries, as_of)
    store.replace("ingestion_metadata", merged)
    return store.read("ingestion_metadata")


def delete_batch(store: Store, batch_id: str) -> DataFrame:
    """Remove one batch from the buffer and its load-log row (before a reload)."""
    buffer, log = store.read("ratings_buffer"), store.read_or_empty("ingestion_metadata")
    counts = store.stage(
        buffer.agg(F.count_if(_is("batch_id", batch_id)).alias("buffer_rows_removed"))
        .crossJoin(log.agg(F.count_if(_is("batch_id", batch_id)).alias("log_rows_removed"))))
    store.drop_partition("ratings_buffer", batch_id)
    store.replace("ingestion_metadata", log.filter(~_is("batch_id", batch_id)))
    return counts.select(F.lit(batch_id).alias("batch_id"), "buffer_rows_removed", "log_rows_removed")


@dataclass
class RepairResult:
    rows: DataFrame
    n_repeats: int
    n_quarantined: int


def repair_buffer(store: Store) -> RepairResult:
    """Keep each rating of the buffer once, set unusable rows aside and correct the load log's counts.

    What goes aside is stored under the buffer's version, so a retry after a
    stop writes it again in its place.  A second run changes nothing.
    """
    label = f"ratings_buffer-{store.version('ratings_buffer')}"
    buffer = store.read("ratings_buffer")
    unusable = store.stage(quality.unusable_rows(buffer).drop("predicted_rating").withColumn("file_name", F.lit(label)))
    repaired = store.stage(quality.one_row_per_rating(buffer))
    n_rows, n_unusable, n_kept = buffer.count(), unusable.count(), repaired.count()
    if n_unusable:
        store.replace_partitions("quarantine", unusable, staged=True)
    if n_kept < n_rows:
        store.replace("ratings_buffer", repaired, staged=True)
    counts = repaired.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"))
    log = store.read_or_empty("ingestion_metadata").join(counts, "batch_id", "left").withColumn("record_count", F.coalesce("_n", F.lit(0)))
    store.replace("ingestion_metadata", log.drop("_n"))
    return RepairResult(repaired, n_rows - n_unusable - n_kept, n_unusable)


# ---- scoring ------------------------------------------------------------

@dataclass
class ScoreResult:
    metrics: DataFrame
    rows_updated: int


def score_batches(store: Store, batch_ids: list[str], expected_mae: float = scoring.EXPECTED_MAE,
                  expected_rmse: float = scoring.EXPECTED_RMSE, tol: float = scoring.TOLERANCE) -> ScoreResult:
    """Measure each batch against the scorer's replies and store the predictions.

    Degradation is only reported: it writes no alert and starts nothing.
    """
    buffer, replies = store.read("ratings_buffer"), store.read("score_replies")
    # One join of the batches' rows with the reduced replies feeds both the
    # metrics (replies only) and the rows written back.
    updated = store.stage(scoring.apply_predictions(
        buffer.filter(F.col("batch_id").isin(batch_ids)), replies, batch_ids))
    metrics = store.stage(scoring.batch_metrics(updated, batch_ids, expected_mae, expected_rmse, tol))
    n_updated, n_changed = updated.agg(F.count_if("_updated"), F.count_if("_changed")).first()
    rows = updated.drop("_updated", "_changed", "_reply")
    if not n_changed:
        # Unchanged rows stay as they are, so a stream over the buffer sees no new files.
        return ScoreResult(metrics, n_updated)
    if store.has("ratings_buffer"):
        store.replace_partitions("ratings_buffer", rows, staged=True)
    else:
        store.replace("ratings_buffer", buffer.filter(~F.coalesce(F.col("batch_id").isin(batch_ids),
                                                                   F.lit(False))).unionByName(rows))
    return ScoreResult(metrics, n_updated)


# ---- monitoring and decisions -------------------------------------------

@dataclass
class MonitorResult:
    alerts: DataFrame
    report: DataFrame


def monitor_drift(store: Store, as_of, min_count: int = drift.MIN_COUNT) -> MonitorResult:
    """Compare the buffer with the train baseline and append the three check rows."""
    train = store.read("ratings").filter(F.col("data_split") == "train")
    # The report reads only ratings and buffer, which this job does not
    # write; the alert rows read the log's largest id, so they are staged
    # before the log changes.
    report = drift.drift_report(train, store.read("ratings_buffer"), min_count=min_count,
                                keep_moments=True)
    rows = store.stage(drift.drift_alert_rows(report, store.read_or_empty("drift_alerts"), as_of))
    if rows.take(1):
        store.append("drift_alerts", rows, staged=True)
    return MonitorResult(rows.orderBy("id"), report.select(*drift.REPORT_COLUMNS))


def export_training_sets(store: Store, out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Write train, buffer, test and combined sets sorted by time; report size and time range.

    Counts and ranges are observed while writing, so each set is read once.
    """
    ratings, buffer = store.read("ratings"), store.read("ratings_buffer")
    train = ratings.filter(F.col("data_split") == "train").select(*RATING_COLS)
    sets = {"train": train, "buffer": buffer.select(*RATING_COLS),
            "test": ratings.filter(F.col("data_split") == "test").select(*RATING_COLS),
            "combined": train.unionByName(buffer.select(*RATING_COLS))}
    rows, paths = [], {}
    for name, df in sets.items():
        obs = Observation(name)
        path = f"{out_dir}/{name}.parquet"
        # Sorted by time, then user, movie and rating so that a hot second is
        # still split across range partitions; observed after the sort, so
        # the sort's sampling pass is not counted.
        (df.orderBy(*[F.col(c).asc_nulls_first() for c in ordering.TIME_ORDER])
         .observe(obs, F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"),
                  F.max("timestamp").alias("hi"))
         .write.parquet(path))
        got = obs.get
        rows.append((name, int(got["n"]), got["lo"], got["hi"]))
        paths[name] = path
    report = store.spark.createDataFrame(
        rows, "set_name string, row_count long, min_timestamp long, max_timestamp long")
    return report, paths


def evaluate_and_log(store: Store, model_version: str, as_of) -> DataFrame:
    """Append a model_metrics row computed from the buffer's stored predictions."""
    row = store.stage(recommender.evaluate_model(
        store.read("ratings_buffer"), store.read("ratings"), store.read_or_empty("model_metrics"),
        model_version, as_of))
    store.append("model_metrics", row, staged=True)
    return row


def decide_and_retrain(store: Store, as_of, work_dir: str, hours: float = decisions.LOOKBACK_HOURS,
                       min_alerts: int = decisions.MIN_ALERTS, min_rows: int = decisions.MIN_ROWS,
                       model_version: str | None = None) -> DataFrame:
    """Decide; when the criteria hold export, retrain, log metrics and promotion; log the decision.

    Each attempt writes its sets and model to a new folder below ``work_dir``.
    The decision for an ``as_of`` is kept there too: a rerun with the same
    folder returns it, and logs it only if the log lacks it.
    """
    decided = Store(store.spark, f"{work_dir}/decided-{_ts(as_of):%Y%m%d%H%M%S%f}")
    if not decided.has("retraining_decisions"):
        alerts = store.read_or_empty("drift_alerts")
        decision = store.stage(decisions.retraining_decision(
            alerts, store.read("ratings_buffer"), as_of, hours, min_alerts, min_rows))
        success = True
        if decision.first()["retrain"]:
            success = _retrain(store, as_of, f"{work_dir}/run-{uuid.uuid4().hex[:8]}",
                               model_version or f"v{_ts(as_of):%Y%m%d%H%M%S}")
        decided.replace("retraining_decisions", decisions.decision_row(
            decision, alerts, store.read_or_empty("retraining_decisions"), as_of, success, hours))
    row = decided.read("retraining_decisions")
    missing = row.join(store.read_or_empty("retraining_decisions").select("id", "decision_date"), ["id", "decision_date"], "left_anti")
    if missing.take(1):
        store.append("retraining_decisions", row, staged=True)
    return row


def _retrain(store: Store, as_of, run_dir: str, version: str) -> bool:
    """Export, fit, evaluate and promote below ``run_dir``; true once the model is fitted and its metrics are logged."""
    logged = False
    try:
        export_training_sets(store, f"{run_dir}/training_sets")
        recommender.train_recommender(store.read("ratings"), store.read("ratings_buffer"), path=f"{run_dir}/model")
        evaluate_and_log(store, version, as_of)
        logged = True
        recommender.promote_if_better(store.read("model_metrics")).write.parquet(f"{run_dir}/promotion.parquet")
    except Exception as exc:
        store.spark.createDataFrame([(str(exc),)], "error string").write.parquet(f"{run_dir}/failure.parquet")
    return logged


# ---- preparation and replay -----------------------------------------------

def prepare_dataset(raw_ratings: DataFrame, raw_movies: DataFrame, out_dir: str, ratio: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Clean and split the whole export and write it, what was rejected and the movie features below ``out_dir``.

    Returns the prepared ratings and one row that accounts for every input
    row: kept, merged (another rating of the same user, movie and second
    stayed) or rejected.
    """
    spark = raw_ratings.sparkSession
    ordered = ordering.with_positions(quality.clean_ratings(raw_ratings), ["timestamp", "userId", "movieId"])
    cut = F.floor(F.lit(float(ratio)) * F.col("total").cast("double"))
    (ordered.select("userId", "movieId", "timestamp", "rating", "rated_at", F.when(F.col("position") < cut, "train").otherwise("test").alias("data_split"))
     .write.parquet(f"{out_dir}/ratings.parquet"))
    quality.rejected_ratings(raw_ratings).write.parquet(f"{out_dir}/rejected.parquet")
    features.genre_pca(raw_movies, 10).write.parquet(f"{out_dir}/movie_features.parquet")
    prepared = spark.read.parquet(f"{out_dir}/ratings.parquet")
    n_input, n_kept, n_rejected = raw_ratings.count(), prepared.count(), spark.read.parquet(f"{out_dir}/rejected.parquet").count()
    return prepared, spark.createDataFrame([(n_input, n_kept, n_input - n_kept - n_rejected, n_rejected)],
                                           "n_input long, n_kept long, n_merged long, n_rejected long")


def replay_weeks(ratings: DataFrame, store: Store, as_of, k: int = 5, min_count: int = drift.MIN_COUNT,
                 min_rows: int = decisions.MIN_ROWS) -> DataFrame:
    """Load the test split as k weekly batch files, one after another, and check drift on all data so far after each.

    ``store`` takes the files, the buffer, which must be empty, and the logs.
    Each file's ratings are counted once and added to a running histogram, so
    a check reads nothing that was loaded earlier.
    """
    spark, rows, so_far = store.spark, [], 0
    train = ratings.filter(F.col("data_split") == "train").groupBy(F.col("rating").alias("value")).agg(F.count(F.lit(1)).alias("nb"))
    counts = store.stage(train.withColumn("nc", F.lit(0).cast("long")))
    write_slices(ratings, f"{store.root}/files", k)
    if not spark.read.parquet(f"{store.root}/files/{ingest.batch_name(1)}.parquet").take(1):
        k = 0
    for i in range(1, k + 1):
        loaded = ingest_file(store, f"{store.root}/files/{ingest.batch_name(i)}.parquet", as_of)
        new = loaded.rows.groupBy(F.col("rating").alias("value")).agg(F.count(F.lit(1)).alias("nc")).withColumn("nb", F.lit(0).cast("long"))
        counts = store.stage(counts.unionByName(new).groupBy("value").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc")))
        report = store.stage(drift.report_from_statistics(drift.histogram_statistics(counts), min_count=min_count))
        checks = store.stage(drift.drift_alert_rows(report, store.read_or_empty("drift_alerts"), as_of))
        store.append("drift_alerts", checks, staged=True)
        found = report.first()
        rows.append((loaded.batch_id, found["n_current"] - so_far, found["n_current"], found["status"], found["ks_statistic"], found["mean_change"],
                     found["std_change"], found["drift_detected"], found["drift_detected"] and found["n_current"] >= min_rows))
        so_far = found["n_current"]
    return spark.createDataFrame(rows, "batch_id string, n_rows long, buffer_rows long, status string, ks_statistic double, mean_change double, "
                                       "std_change double, drift_detected boolean, retrain boolean")


# ---- retention ----------------------------------------------------------

def promote_buffer(store: Store, as_of, clear_only: bool = False) -> DataFrame:
    """Move buffer rows into ratings as 'train' (retry-safe), then empty the buffer.

    The promoted rows form their own partition, tagged by the buffer's
    generation, which changes at the moment the buffer is emptied.  A retry
    before that overwrites the partition instead of adding a second copy; a
    promotion after it gets a partition of its own, whatever its ``as_of``.
    """
    tag = f"promoted-{store.generation('ratings_buffer'):08d}"
    rows = store.read("ratings_buffer").select(
        *RATING_COLS, F.lit("train").alias("data_split"), as_of_literal(as_of).alias("loaded_at"))
    n_rows = rows.count()
    if n_rows:
        if not clear_only:
            store.replace_partitions("ratings", rows, load_tag=tag)
        entry = store.spark.createDataFrame([(tag, _ts(as_of), 0 if clear_only else n_rows)], schemas.PROMOTIONS)
        store.replace("promotions", store.read_or_empty("promotions").filter(F.col("load_tag") != tag).unionByName(entry))
        # The drift baseline changes, and the buffer streams start over and count
        # their triggers from 0 again (see streaming.jobs.checkpoint_for).
        if store.has("stream_checks"):
            store.clear("stream_checks")
        store.clear("ratings_buffer")
    return store.read("ratings")


def archive_alerts(store: Store, as_of, days: float = 30) -> DataFrame:
    """Move alerts strictly older than as_of - days to the archive; keep the rest."""
    cutoff = F.timestamp_add("SECOND", F.lit(-int(round(days * 86400))), as_of_literal(as_of))
    alerts = store.read("drift_alerts")
    old = F.coalesce(F.col("alert_date") < cutoff, F.lit(False))
    archived = store.stage(alerts.filter(old))
    kept = alerts.filter(~old)
    merged = store.read_or_empty("drift_alerts_archive").unionByName(archived).dropDuplicates(["id"])
    store.replace("drift_alerts_archive", merged)
    store.replace("drift_alerts", kept)
    return archived


def export_alerts_csv(store: Store, out_dir: str, as_of, features: list[str] | None = None,
                      show_all: bool = False) -> tuple[DataFrame, str]:
    """Write the filtered, formatted drift log as one CSV with a header, named by date."""
    rows = store.stage(logs.format_alert_log(logs.filter_alerts(store.read("drift_alerts"), features,
                                                               show_all)))
    path = f"{out_dir}/drift_log_{_ts(as_of):%Y%m%d}"
    # The filtered log is small; one ordered file is what people open.
    write_csv(rows.orderBy(F.col("alert_date").desc(), F.col("id").desc()).drop("id"), path,
              single_file=True)
    return rows, path


def write_slices(ratings: DataFrame, out_dir: str, k: int = 5, keep: list[int] | None = None) -> DataFrame:
    """Cut the test split into k weekly slices and write each as ``batch_w{i}.parquet``, ready for ``ingest_file``."""
    spark = ratings.sparkSession
    # Ranked and written once, by slice; a data set then copies its own slice alone.
    staged = new_work_dir(spark, "slices")
    ordering.slice_batches(ratings.filter(F.col("data_split") == "test"), k, keep).write.partitionBy("batch_id").parquet(staged)
    sliced = conform(spark.read.schema(schemas.BATCH_FILE).parquet(staged), schemas.BATCH_FILE)
    names = [ingest.batch_name(i) for i in sorted(set(range(1, k + 1) if keep is None else keep))]
    for name in names:
        sliced.filter(F.col("batch_id") == name).write.parquet(f"{out_dir}/{name}.parquet")
    return spark.read.schema(schemas.BATCH_FILE).parquet(*[f"{out_dir}/{name}.parquet" for name in names])

"""Drift tests between a baseline and a current sample of one numeric column.

Both sides are reduced to one shared value histogram: a single scan of each
side, a map-side partial count and a shuffle of (group, value) counts only.
The KS distance, the means and the sample deviations all come from that
histogram, so no raw value reaches a single task or the driver.  The
histogram holds one row per distinct value and group, which for ratings is
a few dozen rows whatever the data size.

Every function takes ``by`` (a list of grouping columns) to run one test per
group, e.g. per batch or per genre.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.functions import as_of_literal, is_valid, ks_pvalue, relative_change

KS_THRESHOLD = 0.05
MEAN_THRESHOLD = 0.10
STD_THRESHOLD = 0.15
MIN_COUNT = 10_000

# Log names of the three checks, in the order a run writes them.
FEATURE_KS = "rating_distribution_ks"
FEATURE_MEAN = "rating_mean"
FEATURE_STD = "rating_std"

# Labels of the causes of a drift verdict, in report order.
CAUSE_KS = "Distribution shift"
CAUSE_MEAN = "Mean change"
CAUSE_STD = "Variance change"


def value_histogram(baseline: DataFrame, current: DataFrame, col: str = "rating",
                    by: list[str] | None = None) -> DataFrame:
    """Rows (by..., value, nb, nc): counts per distinct value on each side.

    Null and NaN values keep their own rows so that row counts that include
    them come from the same histogram.
    """
    by = list(by or [])
    tagged = (baseline.select(*by, F.col(col).alias("value"), F.lit(True).alias("_b"))
              .unionByName(current.select(*by, F.col(col).alias("value"),
                                          F.lit(False).alias("_b"))))
    return tagged.groupBy(*by, "value").agg(
        F.count_if(F.col("_b")).alias("nb"),
        F.count_if(~F.col("_b")).alias("nc"))


# Without a row on either side their sums are null.
COUNTS = ["rows_b", "rows_c", "n_b", "n_c"]


def histogram_statistics(hist: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per group: row counts, valid counts, means, sample deviations and KS distance.

    Columns: by..., rows_b, rows_c, n_b, n_c, mean_b, mean_c, std_b, std_c, ks.

    One window pass over the histogram (partitioned by the groups) gives the
    group totals and the running counts in value order; one aggregation on
    the same partitioning then reduces each group, so the raw inputs are
    scanned once and the histogram is shuffled once.
    """
    by = list(by or [])
    valid = is_valid("value")
    vb = F.when(valid, F.col("nb")).otherwise(F.lit(0))
    vc = F.when(valid, F.col("nc")).otherwise(F.lit(0))
    group = Window.partitionBy(*by)
    running = group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    w = (hist
         .withColumn("_n_b", F.sum(vb).over(group))
         .withColumn("_n_c", F.sum(vc).over(group))
         .withColumn("_mean_b", F.try_divide(F.sum(F.when(valid, F.col("nb") * F.col("value"))).over(group),
                                             F.col("_n_b")))
         .withColumn("_mean_c", F.try_divide(F.sum(F.when(valid, F.col("nc") * F.col("value"))).over(group),
                                             F.col("_n_c")))
         .withColumn("_cb", F.sum(vb).over(running))
         .withColumn("_cc", F.sum(vc).over(running)))
    gap = F.abs(F.try_divide(F.col("_cb"), F.col("_n_b")) - F.try_divide(F.col("_cc"), F.col("_n_c")))
    grouped = w.groupBy(*by) if by else w
    out = grouped.agg(
        F.sum("nb").alias("rows_b"), F.sum("nc").alias("rows_c"),
        F.max("_n_b").alias("n_b"), F.max("_n_c").alias("n_c"),
        F.max("_mean_b").alias("mean_b"), F.max("_mean_c").alias("mean_c"),
        F.max(F.when(valid, gap)).alias("_d"),
        F.sum(F.when(valid, F.col("nb") * F.pow(F.col("value") - F.col("_mean_b"), 2))).alias("_ss_b"),
        F.sum(F.when(valid, F.col("nc") * F.pow(F.col("value") - F.col("_mean_c"), 2))).alias("_ss_c"))
    both = (F.col("n_b") > 0) & (F.col("n_c") > 0)
    return out.select(
        *by, *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], "mean_b", "mean_c",
        F.when(F.col("n_b") >= 2, F.sqrt(F.col("_ss_b") / (F.col("n_b") - 1))).alias("std_b"),
        F.when(F.col("n_c") >= 2, F.sqrt(F.col("_ss_c") / (F.col("n_c") - 1))).alias("std_c"),
        F.when(both, F.col("_d")).alias("ks"))


def spread_histogram_statistics(hist: DataFrame, by: list[str] | None = None,
                                num_partitions: int | None = None) -> DataFrame:
    """The same statistics for a histogram too large for one task (a continuous column).

    The valid rows are range-partitioned on (groups, value); running counts
    are taken inside each partition and shifted by the counts of the
    group's earlier partitions, which come from a table of at most
    partitions x groups rows.  Exact; the partitioning affects only balance.
    """
    by = list(by or [])
    valid = is_valid("value")
    n = num_partitions or max(1, int(hist.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    totals = hist.groupBy(*by).agg(
        F.sum("nb").alias("rows_b"), F.sum("nc").alias("rows_c"),
        F.sum(F.when(valid, F.col("nb")).otherwise(0)).alias("n_b"),
        F.sum(F.when(valid, F.col("nc")).otherwise(0)).alias("n_c"),
        F.sum(F.when(valid, F.col("nb") * F.col("value"))).alias("_s_b"),
        F.sum(F.when(valid, F.col("nc") * F.col("value"))).alias("_s_c"))
    totals = (totals.withColumn("mean_b", F.try_divide(F.col("_s_b"), F.col("n_b")))
              .withColumn("mean_c", F.try_divide(F.col("_s_c"), F.col("n_c"))).drop("_s_b", "_s_c"))
    ranged = (hist.filter(valid).repartitionByRange(n, *by, "value")
              .withColumn("_pid", F.spark_partition_id()))
    sums = ranged.groupBy(*by, "_pid").agg(F.sum("nb").alias("_pb"), F.sum("nc").alias("_pc"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, "_pid", F.coalesce(F.sum("_pb").over(earlier), F.lit(0)).alias("_ob"),
                          F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_oc"))
    inside = Window.partitionBy(*by, "_pid").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    local = (ranged.withColumn("_rb", F.sum("nb").over(inside))
             .withColumn("_rc", F.sum("nc").over(inside))
             .join(offsets, [*by, "_pid"]))
    moments = totals.select(*by, "n_b", "n_c", "mean_b", "mean_c")
    steps = local.join(moments, by) if by else local.crossJoin(moments)
    gap = F.abs(F.try_divide(F.col("_ob") + F.col("_rb"), F.col("n_b"))
                - F.try_divide(F.col("_oc") + F.col("_rc"), F.col("n_c")))
    grouped = steps.groupBy(*by) if by else steps
    per_group = grouped.agg(
        F.max(gap).alias("_d"),
        F.sum(F.col("nb") * F.pow(F.col("value") - F.col("mean_b"), 2)).alias("_ss_b"),
        F.sum(F.col("nc") * F.pow(F.col("value") - F.col("mean_c"), 2)).alias("_ss_c"))
    out = totals.join(per_group, by, "left") if by else totals.crossJoin(per_group)
    both = (F.col("n_b") > 0) & (F.col("n_c") > 0)
    return out.select(
        *by, *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS], "mean_b", "mean_c",
        F.when(F.col("n_b") >= 2, F.sqrt(F.col("_ss_b") / (F.col("n_b") - 1))).alias("std_b"),
        F.when(F.col("n_c") >= 2, F.sqrt(F.col("_ss_c") / (F.col("n_c") - 1))).alias("std_c"),
        F.when(both, F.col("_d")).alias("ks"))


def drift_statistics(baseline: DataFrame, current: DataFrame, col: str = "rating",
                     by: list[str] | None = None, spread: bool = False) -> DataFrame:
    """Histogram statistics of the two sides.

    ``spread`` selects the distributed form, for columns with so many
    distinct values that their histogram should not sit in one task.
    """
    hist = value_histogram(baseline, current, col, by)
    if spread:
        return spread_histogram_statistics(hist, by)
    return histogram_statistics(hist, by)


def ks_two_sample(baseline: DataFrame, current: DataFrame, col: str = "rating",
                  threshold: float = KS_THRESHOLD, by: list[str] | None = None,
                  spread: bool = False) -> DataFrame:
    """Largest gap between the two empirical CDFs, its p-value, and drift = gap > threshold."""
    by = list(by or [])
    s = drift_statistics(baseline, current, col, by, spread)
    return s.select(
        *by, F.col("n_b").alias("n_baseline"), F.col("n_c").alias("n_current"),
        F.col("ks").alias("ks_statistic"),
        ks_pvalue(F.col("ks"), F.col("n_b"), F.col("n_c")).alias("p_value"),
        F.coalesce(F.col("ks") > threshold, F.lit(False)).alias("drift"))


def mean_shift(baseline: DataFrame, current: DataFrame, col: str = "rating",
               threshold: float = MEAN_THRESHOLD, by: list[str] | None = None, spread: bool = False) -> DataFrame:
    """Relative change of the mean, |current - baseline| / baseline."""
    by = list(by or [])
    s = drift_statistics(baseline, current, col, by, spread)
    change = relative_change(F.col("mean_c"), F.col("mean_b"))
    return s.select(
        *by, F.col("mean_b").alias("baseline_mean"), F.col("mean_c").alias("current_mean"),
        change.alias("change"), (change * 100).alias("change_pct"),
        F.coalesce(change > threshold, F.lit(False)).alias("drift"))


def std_shift(baseline: DataFrame, current: DataFrame, col: str = "rating",
              threshold: float = STD_THRESHOLD, by: list[str] | None = None, spread: bool = False) -> DataFrame:
    """Relative change of the sample standard deviation."""
    by = list(by or [])
    s = drift_statistics(baseline, current, col, by, spread)
    change = relative_change(F.col("std_c"), F.col("std_b"))
    return s.select(
        *by, F.col("std_b").alias("baseline_std"), F.col("std_c").alias("current_std"),
        change.alias("change"), (change * 100).alias("change_pct"),
        F.coalesce(change > threshold, F.lit(False)).alias("drift"))


def report_from_statistics(s: DataFrame, by: list[str] | None = None,
                           min_count: int = MIN_COUNT, ks_threshold: float = KS_THRESHOLD,
                           mean_threshold: float = MEAN_THRESHOLD,
                           std_threshold: float = STD_THRESHOLD) -> DataFrame:
    """The drift verdict from histogram statistics; keeps the means and deviations."""
    by = list(by or [])
    tested = F.col("rows_c") >= min_count
    ks = F.col("ks")
    mean_change = relative_change(F.col("mean_c"), F.col("mean_b"))
    std_change = relative_change(F.col("std_c"), F.col("std_b"))
    ks_drift = tested & F.coalesce(ks > ks_threshold, F.lit(False))
    mean_drift = tested & F.coalesce(mean_change > mean_threshold, F.lit(False))
    std_drift = tested & F.coalesce(std_change > std_threshold, F.lit(False))
    causes = F.concat_ws(", ", F.when(F.col("ks_drift"), F.lit(CAUSE_KS)),
                         F.when(F.col("mean_drift"), F.lit(CAUSE_MEAN)),
                         F.when(F.col("std_drift"), F.lit(CAUSE_STD)))
    return (s.select(
        *by,
        F.when(tested, "tested").otherwise("insufficient_data").alias("status"),
        F.col("rows_b").alias("n_baseline"), F.col("rows_c").alias("n_current"),
        F.when(tested, ks).alias("ks_statistic"),
        F.when(tested, ks_pvalue(ks, F.col("n_b"), F.col("n_c"))).alias("ks_pvalue"),
        F.when(tested, mean_change).alias("mean_change"),
        F.when(tested, std_change).alias("std_change"),
        ks_drift.alias("ks_drift"), mean_drift.alias("mean_drift"), std_drift.alias("std_drift"),
        F.when(tested, F.col("mean_b")).alias("baseline_mean"),
        F.when(tested, F.col("mean_c")).alias("current_mean"),
        F.when(tested, F.col("std_b")).alias("baseline_std"),
        F.when(tested, F.col("std_c")).alias("current_std"))
        .withColumn("drift_detected", F.col("ks_drift") | F.col("mean_drift") | F.col("std_drift"))
        .withColumn("causes", F.when(F.col("drift_detected"), causes)))


REPORT_COLUMNS = ["status", "n_baseline", "n_current", "ks_statistic", "ks_pvalue", "mean_change",
                  "std_change", "ks_drift", "mean_drift", "std_drift", "drift_detected", "causes"]


def drift_report(baseline: DataFrame, current: DataFrame, col: str = "rating",
                 min_count: int = MIN_COUNT, by: list[str] | None = None,
                 keep_moments: bool = False, spread: bool = False, **thresholds) -> DataFrame:
    """Size gate, then KS, mean and spread tests; any one suffices for drift."""
    by = list(by or [])
    s = drift_statistics(baseline, current, col, by, spread)
    report = report_from_statistics(s, by, min_count, **thresholds)
    if keep_moments:
        return report
    return report.select(*by, *REPORT_COLUMNS)


def drift_alert_rows(report: DataFrame, existing_alerts: DataFrame, as_of,
                     ks_threshold: float = KS_THRESHOLD, mean_threshold: float = MEAN_THRESHOLD,
                     std_threshold: float = STD_THRESHOLD) -> DataFrame:
    """Three drift-log rows per tested report, fired or not; none when skipped.

    ``report`` must come from ``drift_report(..., keep_moments=True)``.  Ids
    continue after the largest existing id.
    """
    next_id = existing_alerts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    tested = report.filter(F.col("status") == "tested")
    checks = F.array(
        F.struct(F.lit(1).alias("k"), F.lit(FEATURE_KS).alias("feature_name"),
                 F.col("ks_statistic").alias("drift_score"),
                 F.lit(float(ks_threshold)).alias("threshold"),
                 F.col("ks_drift").alias("alert_triggered"),
                 F.concat(F.lit("KS test p-value: "),
                          F.format_string("%.4f", F.col("ks_pvalue"))).alias("notes")),
        F.struct(F.lit(2).alias("k"), F.lit(FEATURE_MEAN).alias("feature_name"),
                 F.col("mean_change").alias("drift_score"),
                 F.lit(float(mean_threshold)).alias("threshold"),
                 F.col("mean_drift").alias("alert_triggered"),
                 F.format_string("Baseline: %.3f, New: %.3f", F.col("baseline_mean"),
                                 F.col("current_mean")).alias("notes")),
        F.struct(F.lit(3).alias("k"), F.lit(FEATURE_STD).alias("feature_name"),
                 F.col("std_change").alias("drift_score"),
                 F.lit(float(std_threshold)).alias("threshold"),
                 F.col("std_drift").alias("alert_triggered"),
                 F.format_string("Baseline: %.3f, New: %.3f", F.col("baseline_std"),
                                 F.col("current_std")).alias("notes")))
    rows = tested.select(F.inline(checks)).crossJoin(next_id)
    return rows.select(
        (F.col("_base") + F.col("k")).cast("long").alias("id"),
        as_of_literal(as_of).alias("alert_date"),
        "feature_name", F.col("drift_score").cast("double").alias("drift_score"),
        "threshold", "alert_triggered", "notes")


def drift_by_batch(baseline: DataFrame, buffer: DataFrame, col: str = "rating",
                   cumulative: bool = True, min_count: int = MIN_COUNT) -> DataFrame:
    """The drift report after each numbered batch, on all rows so far or on the batch alone.

    Works on histograms only: the buffer is counted per (batch, value) once,
    and each target batch sums the histograms of the batches it covers.
    The replication is bounded by batches x distinct values.
    """
    from ratingwatch.functions import batch_no

    cur = (buffer.select(batch_no(F.col("batch_id")).alias("_batch"), F.col(col).alias("value"))
           .filter(F.col("_batch").isNotNull())
           .groupBy("_batch", "value").agg(F.count(F.lit(1)).alias("nc")))
    targets = cur.select("_batch").distinct().agg(F.sort_array(F.collect_list("_batch")).alias("_all"))
    base = (baseline.select(F.col(col).alias("value"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("nb")))
    if cumulative:
        cover = F.filter(F.col("_all"), lambda t: t >= F.col("_batch"))
    else:
        cover = F.array(F.col("_batch"))
    cur_t = (cur.crossJoin(targets)
             .select(F.explode(cover).alias("target"), "value", "nc")
             .groupBy("target", "value").agg(F.sum("nc").alias("nc"))
             .withColumn("nb", F.lit(0).cast("long")))
    base_t = (base.crossJoin(targets)
              .select(F.explode("_all").alias("target"), "value", "nb")
              .withColumn("nc", F.lit(0).cast("long")))
    hist = (cur_t.unionByName(base_t)
            .groupBy("target", "value").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc")))
    stats = histogram_statistics(hist, ["target"])
    report = report_from_statistics(stats, ["target"], min_count)
    return (report.select(
        F.concat(F.lit("batch_w"), F.col("target").cast("string")).alias("batch_id"),
        "n_current", "status", "ks_statistic", "mean_change", "std_change", "drift_detected",
        F.col("target").alias("_order"))
        .orderBy("_order").drop("_order"))

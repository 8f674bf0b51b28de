"""Evaluation and economics of scored runs.

Input is a scored frame with a run column (``run_id``), a 0/1 label
(``churn_flag``), a score (``probability``) and, for the economics, the
monthly charge. A row is flagged when its probability is at least the
threshold, the threshold being the double nearest the decimal value.

Rank metrics (ROC-AUC, average precision, ROC curve) need, for every
distinct score, how many positives and negatives score at least as high.
An unpartitioned window would put a whole run in one task, so the running
sums are taken in two levels: scores are cut into fixed range buckets,
bucket totals (a small table) give each bucket's offset, and the running
sum inside a bucket is a window partitioned by (run, bucket). The
threshold curve needs only 91 grid points, so rows are first aggregated
into grid buckets and the reverse running sum runs over 92 rows per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.rounding import ratio_half_up

RUN, LABEL, SCORE, MONTHLY = "run_id", "churn_flag", "probability", "monthly_charges"
# Business constants of the retention offer.
OFFER_COST = 35.0
SAVE_RATE = 0.30
HORIZON_MONTHS = 12
# Thresholds reported by default, and the threshold grid i / 100 for i = 5..95.
REPORT_THRESHOLDS = (0.5, 0.31)
GRID_LOW, GRID_HIGH = 5, 95
# Range buckets of the two-level running sums.
SCORE_BUCKETS = 65536


def _pos() -> Column:
    return F.count_if(F.col(LABEL) == 1)


def _neg() -> Column:
    return F.count_if(F.col(LABEL) == 0)


def score_counts(scores: DataFrame, by: str = RUN) -> DataFrame:
    """Per run and distinct score: positives and negatives at the score, and at or above it.

    Columns: by, s, pos, neg, cum_pos, cum_neg (inclusive of s), P, N.
    """
    distinct = scores.groupBy(by, F.col(SCORE).alias("s")).agg(_pos().alias("pos"), _neg().alias("neg"))
    clamped = F.least(F.greatest(F.col("s"), F.lit(0.0)), F.lit(1.0))
    bucket = F.least(F.floor(clamped * SCORE_BUCKETS), F.lit(SCORE_BUCKETS - 1)).cast("int")
    distinct = distinct.withColumn("bucket", bucket)
    per_bucket = distinct.groupBy(by, "bucket").agg(
        F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg")
    )
    higher = Window.partitionBy(by).orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(by)
    offsets = per_bucket.select(
        by,
        "bucket",
        F.coalesce(F.sum("b_pos").over(higher), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("b_neg").over(higher), F.lit(0)).alias("off_neg"),
        F.sum("b_pos").over(whole).alias("P"),
        F.sum("b_neg").over(whole).alias("N"),
    )
    inside = Window.partitionBy(by, "bucket").orderBy(F.desc("s")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return distinct.join(offsets, [by, "bucket"]).select(
        by,
        "s",
        "pos",
        "neg",
        (F.col("off_pos") + F.sum("pos").over(inside)).alias("cum_pos"),
        (F.col("off_neg") + F.sum("neg").over(inside)).alias("cum_neg"),
        "P",
        "N",
    )


def roc_auc(scores: DataFrame, by: str = RUN) -> DataFrame:
    """Share of (positive, negative) pairs ranked right, ties counting half."""
    counts = score_counts(scores, by)
    below = F.col("N") - F.col("cum_neg")
    pairs = F.col("pos").cast("double") * (below.cast("double") + F.col("neg") * 0.5)
    agg = counts.groupBy(by).agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"), F.sum(pairs).alias("_won")
    )
    return agg.select(
        by,
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_won") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("roc_auc"),
    )


def auc_difference(scores: DataFrame) -> DataFrame:
    """ROC-AUC of every two runs over the customers they share, with DeLong's standard error.

    A customer's placement in a run is the share of the other class that the run
    ranks on the right side, ties counting half. Placements come from the counts
    per distinct score, so no two customers are ever compared.
    """
    side = lambda s: scores.select("customer_id", LABEL, F.col(RUN).alias(f"run_{s}"), F.col(SCORE).alias(f"s_{s}"))
    paired = side("a").join(side("b"), ["customer_id", LABEL]).where("run_a < run_b")
    paired = paired.withColumn("runs", F.struct("run_a", "run_b"))
    placed = paired
    for s in ("a", "b"):
        counts = score_counts(paired.select("runs", LABEL, F.col(f"s_{s}").alias(SCORE)), "runs")
        over_stayers = (F.col("N") - F.col("cum_neg") + F.col("neg") / 2) / F.col("N")
        under_churners = (F.col("cum_pos") - F.col("pos") / 2) / F.col("P")
        shares = counts.select(
            "runs", F.col("s").alias(f"s_{s}"), over_stayers.alias(f"over_{s}"), under_churners.alias(f"under_{s}")
        )
        placed = placed.join(shares, ["runs", f"s_{s}"])
    churner, stayer = F.col(LABEL) == 1, F.col(LABEL) == 0
    found = (
        placed.groupBy("runs")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(churner).alias("churners"),
            F.count_if(stayer).alias("stayers"),
            F.avg(F.when(churner, F.col("over_a"))).alias("roc_auc_a"),
            F.avg(F.when(churner, F.col("over_b"))).alias("roc_auc_b"),
            F.var_samp(F.when(churner, F.col("over_a") - F.col("over_b"))).alias("of_churners"),
            F.var_samp(F.when(stayer, F.col("under_a") - F.col("under_b"))).alias("of_stayers"),
        )
        .where("churners >= 2 AND stayers >= 2")
    )
    error = F.sqrt(F.col("of_churners") / F.col("churners") + F.col("of_stayers") / F.col("stayers"))
    difference = F.col("roc_auc_a") - F.col("roc_auc_b")
    return found.select(
        "runs.*",
        "customers",
        "roc_auc_a",
        "roc_auc_b",
        difference.alias("difference"),
        error.alias("standard_error"),
        (difference - 1.96 * error).alias("low"),
        (difference + 1.96 * error).alias("high"),
    )


def average_precision(scores: DataFrame, by: str = RUN) -> DataFrame:
    """Sum over distinct scores of recall step times precision; tied scores enter together."""
    counts = score_counts(scores, by)
    term = (F.col("pos") / F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    agg = counts.groupBy(by).agg(F.first("P").alias("P"), F.sum(F.when(F.col("P") > 0, term)).alias("ap"))
    return agg.select(by, F.when(F.col("P") > 0, F.coalesce("ap", F.lit(0.0))).alias("pr_auc"))


def roc_curve(scores: DataFrame, by: str = RUN) -> DataFrame:
    """One ROC point per run and distinct score."""
    counts = score_counts(scores, by)
    return counts.select(
        by,
        F.col("s").alias("threshold"),
        F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("tpr"),
    )


def _ratio4(num: Column, den: Column) -> Column:
    return F.coalesce(ratio_half_up(num, den, 4), F.lit(0.0))


def _metrics_from_counts(tn: Column, fp: Column, fn: Column, tp: Column) -> list[Column]:
    return [
        _ratio4(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _ratio4(tp, tp + fp).alias("precision"),
        _ratio4(tp, tp + fn).alias("recall"),
        _ratio4(tp * 2, tp * 2 + fp + fn).alias("f1"),
    ]


def _profit(tp_money: Column, flagged: Column, cost: float, save_rate: float, months: int) -> Column:
    return F.lit(months * save_rate) * F.coalesce(tp_money, F.lit(0.0)) - F.lit(cost) * flagged


def classification_metrics(
    scores: DataFrame, thresholds: tuple[float, ...] = REPORT_THRESHOLDS, by: str = RUN
) -> DataFrame:
    """Confusion counts and 4-place ratios per run and threshold, in one pass."""
    p, y = F.col(SCORE), F.col(LABEL)
    aggs = []
    for i, t in enumerate(thresholds):
        hit = p >= F.lit(float(t))
        aggs += [
            F.count_if(~hit & (y == 0)).alias(f"tn{i}"),
            F.count_if(hit & (y == 0)).alias(f"fp{i}"),
            F.count_if(~hit & (y == 1)).alias(f"fn{i}"),
            F.count_if(hit & (y == 1)).alias(f"tp{i}"),
        ]
    wide = scores.groupBy(by).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tn{i}").alias("tn"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
                F.col(f"tp{i}").alias("tp"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    long = wide.select(by, F.inline(entries))
    tn, fp, fn, tp = (F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp"))
    return long.select(by, "threshold", tn.alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp"),
                       *_metrics_from_counts(tn, fp, fn, tp))


def expected_profit(
    scores: DataFrame,
    threshold: float = 0.5,
    cost: float = OFFER_COST,
    save_rate: float = SAVE_RATE,
    months: int = HORIZON_MONTHS,
    by: str = RUN,
) -> DataFrame:
    """Expected annual dollars saved by contacting every row scored at or above ``threshold``."""
    hit = F.col(SCORE) >= F.lit(float(threshold))
    tp = hit & (F.col(LABEL) == 1)
    agg = scores.groupBy(by).agg(
        F.count_if(hit).alias("flagged"),
        F.count_if(tp).alias("true_positives"),
        F.sum(F.when(tp, F.col(MONTHLY))).alias("_money"),
    )
    return agg.select(
        by,
        F.col("flagged").cast("long"),
        F.col("true_positives").cast("long"),
        _profit(F.col("_money"), F.col("flagged"), cost, save_rate, months).alias("expected_profit"),
    )


def grid_index(p: Column, low: int = GRID_LOW, high: int = GRID_HIGH) -> Column:
    """The highest grid point i (low..high) with i / 100 <= p, or low - 1 below the grid.

    Comparisons are made against the doubles i / 100, so a score lying
    exactly on a grid value is flagged at that threshold.
    """
    pc = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    i0 = F.floor(pc * 100).cast("int")
    adjusted = (
        F.when((i0 + 1) / F.lit(100) <= pc, i0 + 1).when(i0 / F.lit(100) > pc, i0 - 1).otherwise(i0)
    )
    return F.least(F.greatest(adjusted, F.lit(low - 1)), F.lit(high))


def threshold_curve(
    scores: DataFrame,
    cost: float = OFFER_COST,
    save_rate: float = SAVE_RATE,
    months: int = HORIZON_MONTHS,
    by: str = RUN,
    low: int = GRID_LOW,
    high: int = GRID_HIGH,
) -> DataFrame:
    """Flagged, recall, precision, F1 and profit at every grid threshold, all 91 per run."""
    y = F.col(LABEL)
    buckets = scores.groupBy(by, grid_index(F.col(SCORE), low, high).alias("i")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("tp"),
        F.sum(F.when(y == 1, F.col(MONTHLY))).alias("money"),
    )
    runs = buckets.groupBy(by).agg(F.sum("tp").alias("P"))
    grid = runs.select(by, "P", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("i"))
    at_or_above = Window.partitionBy(by).orderBy(F.desc("i")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = grid.join(buckets.where(F.col("i") >= low), [by, "i"], "left").select(
        by,
        "i",
        "P",
        F.sum(F.coalesce("n", F.lit(0))).over(at_or_above).alias("flagged"),
        F.sum(F.coalesce("tp", F.lit(0))).over(at_or_above).alias("tp"),
        F.sum(F.coalesce("money", F.lit(0.0))).over(at_or_above).alias("money"),
    )
    tp, flagged, P = F.col("tp"), F.col("flagged"), F.col("P")
    recall = F.when(P > 0, tp / P).otherwise(0.0)
    precision = F.when(flagged > 0, tp / flagged).otherwise(0.0)
    return curve.select(
        by,
        (F.col("i") / F.lit(100)).alias("threshold"),
        flagged.cast("long").alias("flagged"),
        recall.alias("recall"),
        precision.alias("precision"),
        F.when(tp > 0, 2 * tp / (flagged + P)).otherwise(0.0).alias("f1"),
        _profit(F.col("money"), flagged, cost, save_rate, months).alias("expected_profit"),
    )


def best_threshold(curve: DataFrame, by: str = RUN) -> DataFrame:
    """Per run, the curve row of highest profit; the lowest threshold wins a tie."""
    best = curve.groupBy(by).agg(
        F.max(
            F.struct(
                F.col("expected_profit"),
                (-F.col("threshold")).alias("neg_threshold"),
                F.col("threshold"),
                F.col("flagged"),
                F.col("recall"),
                F.col("precision"),
            )
        ).alias("b")
    )
    return best.select(
        by,
        F.col("b.threshold").alias("threshold"),
        F.col("b.flagged").alias("flagged"),
        F.col("b.expected_profit").alias("expected_profit"),
        F.col("b.recall").alias("recall"),
        F.col("b.precision").alias("precision"),
    )


def compare_operating_points(
    scores: DataFrame,
    choose_run: str = "random_forest:oof",
    test_run: str = "random_forest:test",
    default_threshold: float = 0.5,
) -> DataFrame:
    """Test metrics and profit at the default threshold and at the profit-optimal one.

    The business threshold is chosen on ``choose_run`` (out-of-fold training
    scores) and attached as a scalar subquery; the test run is read once.
    """
    chosen = best_threshold(threshold_curve(scores.where(F.col(RUN) == choose_run))).select("threshold")
    business_t = chosen.scalar()
    test = scores.where(F.col(RUN) == test_run)
    p, y = F.col(SCORE), F.col(LABEL)
    points = [("default", F.lit(float(default_threshold))), ("business", business_t)]
    aggs = []
    for i, (_, t) in enumerate(points):
        hit = p >= t
        aggs += [
            F.count_if(~hit & (y == 0)).alias(f"tn{i}"),
            F.count_if(hit & (y == 0)).alias(f"fp{i}"),
            F.count_if(~hit & (y == 1)).alias(f"fn{i}"),
            F.count_if(hit & (y == 1)).alias(f"tp{i}"),
            F.sum(F.when(hit & (y == 1), F.col(MONTHLY))).alias(f"m{i}"),
        ]
    wide = test.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("operating_point"),
                (F.lit(float(default_threshold)) if i == 0 else business_t).alias("threshold"),
                F.col(f"tn{i}").alias("tn"),
                F.col(f"fp{i}").alias("fp"),
                F.col(f"fn{i}").alias("fn"),
                F.col(f"tp{i}").alias("tp"),
                F.col(f"m{i}").alias("money"),
            )
            for i, (name, _) in enumerate(points)
        ]
    )
    long = wide.select(F.inline(entries))
    tn, fp, fn, tp = (F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp"))
    profit = _profit(F.col("money"), fp + tp, OFFER_COST, SAVE_RATE, HORIZON_MONTHS)
    return long.select(
        "operating_point",
        "threshold",
        tn.alias("tn"),
        fp.alias("fp"),
        fn.alias("fn"),
        tp.alias("tp"),
        *_metrics_from_counts(tn, fp, fn, tp),
        F.round(profit, 2).alias("expected_profit"),
        profit.alias("_profit"),
    )


def calibration_curve(scores: DataFrame, bins: int = 10, by: str = RUN) -> DataFrame:
    """Mean probability and observed churn rate in equal bins of probability; a boundary belongs to the upper bin."""
    p = F.col(SCORE)
    guess = F.floor(p * bins)
    # The product may round up to a boundary that the score does not reach.
    found = F.least(F.when(p < guess / bins, guess - 1).otherwise(guess), F.lit(bins - 1)).cast("int")
    return scores.groupBy(by, found.alias("bin")).agg(
        F.count("*").alias("scored"), F.avg(p).alias("mean_probability"), F.avg(LABEL).alias("churn_rate")
    )


def project_book_value(
    scores: DataFrame,
    book_size: int = 500_000,
    choose_run: str = "random_forest:oof",
    test_run: str = "random_forest:test",
) -> DataFrame:
    """Test-set profit at the business threshold scaled to a book of ``book_size``."""
    points = compare_operating_points(scores, choose_run, test_run)
    business = points.where(F.col("operating_point") == "business").select(
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
        F.col("_profit").alias("test_profit"),
    )
    return business.select(
        F.col("test_rows").cast("long"),
        F.when(F.col("test_rows") > 0, F.col("test_profit")).alias("test_profit"),
        F.lit(book_size).cast("long").alias("book_size"),
        F.when(
            F.col("test_rows") > 0, F.round(F.col("test_profit") * book_size / F.col("test_rows"), 2)
        ).alias("projected_annual_value"),
    )


# --- DuckDB reference SQL over ``model_scores`` ---------------------------

_COUNTS_SQL = """
WITH d AS (
  SELECT run_id, probability AS s,
         count(*) FILTER (WHERE churn_flag = 1) AS pos,
         count(*) FILTER (WHERE churn_flag = 0) AS neg
  FROM model_scores GROUP BY run_id, probability
), c AS (
  SELECT run_id, s, pos, neg,
         sum(pos) OVER (PARTITION BY run_id ORDER BY s DESC) AS cum_pos,
         sum(neg) OVER (PARTITION BY run_id ORDER BY s DESC) AS cum_neg,
         sum(pos) OVER (PARTITION BY run_id) AS P,
         sum(neg) OVER (PARTITION BY run_id) AS N
  FROM d
)
"""

ROC_AUC_SQL = (
    _COUNTS_SQL
    + """
SELECT run_id, CAST(max(P) AS BIGINT) AS positives, CAST(max(N) AS BIGINT) AS negatives,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN
         sum(pos * ((N - cum_neg) + 0.5 * neg)) / (max(P) * max(N)) END AS roc_auc
FROM c GROUP BY run_id
"""
)

AVERAGE_PRECISION_SQL = (
    _COUNTS_SQL
    + """
SELECT run_id, CASE WHEN max(P) > 0 THEN sum((pos / P) * (cum_pos / (cum_pos + cum_neg))) END
       AS pr_auc
FROM c GROUP BY run_id
"""
)

ROC_CURVE_SQL = (
    _COUNTS_SQL
    + """
SELECT run_id, s AS threshold,
       CASE WHEN N > 0 THEN cum_neg / N END AS fpr,
       CASE WHEN P > 0 THEN cum_pos / P END AS tpr
FROM c
"""
)


def _metrics_sql(t: str) -> str:
    return f"""
SELECT run_id, CAST({t} AS DOUBLE) AS threshold,
       count(*) FILTER (WHERE probability < {t} AND churn_flag = 0) AS tn,
       count(*) FILTER (WHERE probability >= {t} AND churn_flag = 0) AS fp,
       count(*) FILTER (WHERE probability < {t} AND churn_flag = 1) AS fn,
       count(*) FILTER (WHERE probability >= {t} AND churn_flag = 1) AS tp
FROM model_scores GROUP BY run_id"""


def _r4(num: str, den: str) -> str:
    return (
        f"coalesce(CASE WHEN ({den}) > 0 THEN CAST((2 * ({num}) * 10000 + ({den})) "
        f"// (2 * ({den})) AS DOUBLE) / 10000 END, 0.0)"
    )


CLASSIFICATION_METRICS_SQL = f"""
WITH m AS ({_metrics_sql('0.5')} UNION ALL {_metrics_sql('0.31')})
SELECT run_id, threshold, tn, fp, fn, tp,
       {_r4('tp + tn', 'tp + tn + fp + fn')} AS accuracy,
       {_r4('tp', 'tp + fp')} AS precision,
       {_r4('tp', 'tp + fn')} AS recall,
       {_r4('2 * tp', '2 * tp + fp + fn')} AS f1
FROM m
"""

EXPECTED_PROFIT_SQL = """
SELECT run_id,
       count(*) FILTER (WHERE probability >= 0.5) AS flagged,
       count(*) FILTER (WHERE probability >= 0.5 AND churn_flag = 1) AS true_positives,
       CAST(12 AS DOUBLE) * CAST(0.30 AS DOUBLE) * coalesce(sum(monthly_charges)
         FILTER (WHERE probability >= 0.5 AND churn_flag = 1), 0)
       - 35 * count(*) FILTER (WHERE probability >= 0.5) AS expected_profit
FROM model_scores GROUP BY run_id
"""

THRESHOLD_CURVE_SQL = """
WITH g AS (SELECT i, i / 100 AS t FROM range(5, 96) r(i)),
runs AS (SELECT run_id, count(*) FILTER (WHERE churn_flag = 1) AS P FROM model_scores GROUP BY run_id),
c AS (
  SELECT r.run_id, g.t AS threshold, r.P,
         count(m.run_id) AS flagged,
         count(m.run_id) FILTER (WHERE m.churn_flag = 1) AS tp,
         coalesce(sum(m.monthly_charges) FILTER (WHERE m.churn_flag = 1), 0) AS money
  FROM runs r CROSS JOIN g
  LEFT JOIN model_scores m ON m.run_id = r.run_id AND m.probability >= g.t
  GROUP BY r.run_id, g.t, r.P
)
SELECT run_id, threshold, flagged,
       CASE WHEN P > 0 THEN tp / P ELSE 0.0 END AS recall,
       CASE WHEN flagged > 0 THEN tp / flagged ELSE 0.0 END AS precision,
       CASE WHEN tp > 0 THEN 2 * tp / (flagged + P) ELSE 0.0 END AS f1,
       CAST(12 AS DOUBLE) * CAST(0.30 AS DOUBLE) * money - 35 * flagged AS expected_profit
FROM c
"""

BEST_THRESHOLD_SQL = f"""
WITH curve AS ({THRESHOLD_CURVE_SQL}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY expected_profit DESC, threshold ASC) AS rn
  FROM curve
)
SELECT run_id, threshold, flagged, expected_profit, recall, precision FROM ranked WHERE rn = 1
"""

CALIBRATION_CURVE_SQL = """
SELECT run_id, CAST(least(floor(CAST(probability AS DECIMAL(18, 9)) * 10), 9) AS INTEGER) AS bin, count(*) AS scored,
       avg(probability) AS mean_probability, avg(churn_flag) AS churn_rate
FROM model_scores GROUP BY ALL
"""

AUC_DIFFERENCE_SQL = """
WITH p AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, a.churn_flag AS y, a.probability AS sa, b.probability AS sb
  FROM model_scores a JOIN model_scores b USING (customer_id, churn_flag) WHERE a.run_id < b.run_id
),
r AS (
  SELECT *, rank() OVER wa + count(*) OVER ea / 2 AS ra, rank() OVER wb + count(*) OVER eb / 2 AS rb,
         rank() OVER ya + count(*) OVER fa / 2 AS qa, rank() OVER yb + count(*) OVER fb / 2 AS qb,
         count(*) OVER (PARTITION BY run_a, run_b) - count(*) OVER (PARTITION BY run_a, run_b, y) AS others
  FROM p
  WINDOW wa AS (PARTITION BY run_a, run_b ORDER BY sa), ea AS (PARTITION BY run_a, run_b, sa),
         wb AS (PARTITION BY run_a, run_b ORDER BY sb), eb AS (PARTITION BY run_a, run_b, sb),
         ya AS (PARTITION BY run_a, run_b, y ORDER BY sa), fa AS (PARTITION BY run_a, run_b, y, sa),
         yb AS (PARTITION BY run_a, run_b, y ORDER BY sb), fb AS (PARTITION BY run_a, run_b, y, sb)
),
v AS (SELECT run_a, run_b, y, (ra - qa) / others AS pa, (rb - qb) / others AS pb FROM r),
g AS (
  SELECT run_a, run_b, count(*) AS customers, avg(pa) FILTER (WHERE y = 1) AS roc_auc_a,
         avg(pb) FILTER (WHERE y = 1) AS roc_auc_b,
         sqrt(var_samp(pa - pb) FILTER (WHERE y = 1) / count(*) FILTER (WHERE y = 1)
              + var_samp(pa - pb) FILTER (WHERE y = 0) / count(*) FILTER (WHERE y = 0)) AS standard_error
  FROM v GROUP BY run_a, run_b
  HAVING count(*) FILTER (WHERE y = 1) >= 2 AND count(*) FILTER (WHERE y = 0) >= 2
)
SELECT run_a, run_b, customers, roc_auc_a, roc_auc_b, roc_auc_a - roc_auc_b AS difference, standard_error,
       roc_auc_a - roc_auc_b - 1.96 * standard_error AS low, roc_auc_a - roc_auc_b + 1.96 * standard_error AS high
FROM g
"""

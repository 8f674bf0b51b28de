"""Splitting and preprocessing for the churn models.

* ``stratified_split`` and ``stratified_folds`` rank rows by a seeded hash
  inside each class and cut the ranks, so class shares are exact and the
  result does not depend on row order or partitioning. A window over a
  whole class would run in one task; instead ranks are taken in two
  levels: hash-prefix buckets give offsets (a small table), and the rank
  inside a bucket is a window partitioned by (class, bucket).
* ``Preprocessor`` holds what is fitted on training rows only: means and
  population deviations of the 14 numeric features and the kept levels of
  the 16 categorical ones. Both are bounded statistics, collected once and
  applied as literal Column expressions (no join, no shuffle).
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
HASH_BUCKET_BITS = 12
# Most levels a categorical column may have before encoding refuses it.
MAX_LEVELS = 10_000


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the columns, salted by ``seed``; stable across runs and layouts."""
    return F.xxhash64(F.lit(f"seed:{seed}"), *[F.col(c) if isinstance(c, str) else c for c in cols])


def rank_within(df: DataFrame, by: str, key: Column, tie: Column, bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Add ``_rank`` (0-based) of each row inside its ``by`` class, ordered by (key, tie).

    ``key`` is a 64-bit hash; its top ``bits`` form order-preserving buckets.
    """
    staged = df.withColumn("_h", key).withColumn("_tie", tie).withColumn(
        "_bucket", F.shiftright(F.col("_h"), 64 - bits)
    )
    sizes = staged.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(by, "_bucket").orderBy("_h", "_tie")
    return (
        staged.join(offsets, [by, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(inside) - 1)
        .drop("_h", "_tie", "_bucket", "_offset")
    )


def bucket_bits(largest_class: int, rows_per_bucket: int = 1_000_000) -> int:
    """Hash-prefix bits so that a bucket holds about ``rows_per_bucket`` rows (at least 2^12 buckets)."""
    need = max(1, math.ceil(largest_class / rows_per_bucket))
    return max(HASH_BUCKET_BITS, min(24, math.ceil(math.log2(need))))


def _row_tie(df: DataFrame, key: str) -> Column:
    """Tie-break of equal hashes: the key, then a hash of the whole row."""
    return F.concat_ws("\u0001", F.col(key), F.xxhash64(*[F.col(c) for c in df.columns]).cast("string"))


def split_targets(class_sizes: dict[int, int], share: float = TEST_SHARE) -> dict[int, int]:
    """Test rows per class: ceil(share * N) in all, each class within 1 of share * n.

    Largest-remainder rounding of the per-class quotas.
    """
    total = sum(class_sizes.values())
    want = math.ceil(round(share * total, 9))
    quotas = {c: share * n for c, n in class_sizes.items()}
    base = {c: math.floor(round(q, 9)) for c, q in quotas.items()}
    left = want - sum(base.values())
    for c in sorted(quotas, key=lambda c: (-(quotas[c] - base[c]), c)):
        if left <= 0:
            break
        base[c] += 1
        left -= 1
    return base


def stratified_split(
    rows: DataFrame, label: str = "churn_flag", key: str = "customer_id", seed: int = SEED, share: float = TEST_SHARE
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): exactly ceil(share N) test rows, stratified by ``label``."""
    sizes = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    targets = split_targets(sizes, share)
    bits = bucket_bits(max(sizes.values(), default=0))
    ranked = rank_within(rows, label, seeded_hash(seed, key), _row_tie(rows, key), bits)
    limit = F.lit(None).cast("long")
    for c, t in targets.items():
        limit = F.when(F.col(label).eqNullSafe(c), F.lit(t)).otherwise(limit)
    return ranked.withColumn("split", F.when(F.col("_rank") < limit, "test").otherwise("train")).drop("_rank")


def stratified_folds(
    rows: DataFrame, k: int = FOLDS, label: str = "churn_flag", key: str = "customer_id", seed: int = SEED
) -> DataFrame:
    """Add ``fold`` in 0..k-1: ranks by a seeded hash within each class, modulo k."""
    ranked = rank_within(rows, label, seeded_hash(seed + 1, key), _row_tie(rows, key))
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def sample_rows(rows: DataFrame, n: int, seed: int = SEED, key: str = "customer_id") -> DataFrame:
    """min(n, rows) rows drawn without replacement by a seeded hash; a distributed top-n."""
    h = seeded_hash(seed + 2, key, F.xxhash64(*[F.col(c) for c in rows.columns]))
    return rows.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def class_weights(labels: DataFrame, label: str = "churn_flag") -> DataFrame:
    """Balanced weight N / (2 n_c) and boosting weight (negatives / positives for class 1)."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = labels.agg(F.count(F.lit(1))).scalar()
    negatives = labels.agg(F.count_if(F.col(label) == 0)).scalar()
    return counts.select(
        F.col(label),
        F.col("rows").cast("long"),
        (total / (F.col("rows") * 2.0)).alias("balanced_weight"),
        F.when(F.col(label) == 1, negatives / F.col("rows")).otherwise(1.0).alias("boosting_weight"),
    )


def weight_column(labels: DataFrame, kind: str = "balanced", label: str = "churn_flag") -> Column:
    """A weight expression from class counts of ``labels`` (fitted on those rows only)."""
    counts = {r[label]: r["n"] for r in labels.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if kind == "balanced":
        total = n0 + n1
        w0 = total / (2.0 * n0) if n0 else 1.0
        w1 = total / (2.0 * n1) if n1 else 1.0
    elif kind == "boosting":
        w0, w1 = 1.0, (n0 / n1 if n1 else 1.0)
    else:
        w0 = w1 = 1.0
    return F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0))


@dataclass
class Preprocessor:
    """Fitted scaling and one-hot slots; the model matrix is scaled numerics then indicators."""

    means: list[float]
    deviations: list[float]
    levels: list[tuple[str, list[str]]]

    @classmethod
    def fit(cls, train: DataFrame) -> Preprocessor:
        """Fit on engineered training rows: population statistics and sorted levels."""
        stats = train.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(NUMERIC_FEATURES)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(NUMERIC_FEATURES)],
        ).collect()[0]
        means = [float(stats[f"m{i}"] or 0.0) for i in range(len(NUMERIC_FEATURES))]
        devs = []
        for i in range(len(NUMERIC_FEATURES)):
            s = stats[f"s{i}"]
            devs.append(1.0 if s is None or s == 0 else float(s))
        long = train.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
                        for c in CATEGORICAL_FEATURES
                    ]
                )
            )
        ).where(F.col("level").isNotNull())
        distinct = long.distinct().limit(MAX_LEVELS * len(CATEGORICAL_FEATURES) + 1).collect()
        if len(distinct) > MAX_LEVELS * len(CATEGORICAL_FEATURES):
            raise ValueError("too many categorical levels to encode")
        found: dict[str, list[str]] = {c: [] for c in CATEGORICAL_FEATURES}
        for r in distinct:
            found[r["column_name"]].append(r["level"])
        levels = []
        for c in CATEGORICAL_FEATURES:
            values = sorted(found[c])
            levels.append((c, values[1:] if len(values) == 2 else values))
        return cls(means, devs, levels)

    @property
    def slot_names(self) -> list[str]:
        return list(NUMERIC_FEATURES) + [f"{c}_{v}" for c, vs in self.levels for v in vs]

    def slots(self) -> list[tuple[int, str, str, str]]:
        """(slot_index, column_name, level, slot_name) of every indicator slot."""
        out, i = [], len(NUMERIC_FEATURES)
        for c, vs in self.levels:
            for v in vs:
                out.append((i, c, v, f"{c}_{v}"))
                i += 1
        return out

    def z(self, i: int) -> Column:
        c = NUMERIC_FEATURES[i]
        return (F.col(c).cast("double") - F.lit(self.means[i])) / F.lit(self.deviations[i])

    def matrix(self) -> Column:
        """The model-matrix row as array<double>."""
        numeric = [self.z(i) for i in range(len(NUMERIC_FEATURES))]
        indicators = [
            F.coalesce((F.col(c) == F.lit(v)).cast("double"), F.lit(0.0)) for _, c, v, _ in self.slots()
        ]
        return F.array(*numeric, *indicators)

    def transform(self, features: DataFrame, array_col: str = "features", vector_col: str | None = "vec") -> DataFrame:
        out = features.withColumn(array_col, self.matrix())
        if vector_col:
            out = out.withColumn(vector_col, array_to_vector(F.col(array_col)))
        return out

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "deviations": self.deviations, "levels": self.levels})

    @classmethod
    def from_json(cls, text: str) -> Preprocessor:
        d = json.loads(text)
        return cls(d["means"], d["deviations"], [(c, list(v)) for c, v in d["levels"]])


def standard_scale_long(features: DataFrame, pre: Preprocessor, key: str = "customer_id") -> DataFrame:
    """Long rows (key, feature, value, z) of the 14 scaled numerics."""
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"), pre.z(i).alias("z"))
            for i, c in enumerate(NUMERIC_FEATURES)
        ]
    )
    return features.select(key, F.inline(entries))


def one_hot_slots(spark, pre: Preprocessor) -> DataFrame:
    """The indicator slots of a fitted preprocessor, one row each (a bounded table)."""
    return spark.createDataFrame(
        pre.slots(), "slot_index int, column_name string, level string, slot_name string"
    )


def _prep_sql() -> dict[str, str]:
    from churnscope.functions.features import ENGINEER_FEATURES_SQL

    feats = ENGINEER_FEATURES_SQL
    train = f"""
  f AS ({feats}),
  l AS (SELECT DISTINCT customer_id, split FROM model_scores),
  tr AS (SELECT f.* FROM f JOIN l USING (customer_id) WHERE l.split = 'train')"""
    wide = """
  v AS (SELECT c.customer_id, ch.churn_flag
        FROM customers c JOIN services s USING (customer_id)
        JOIN accounts a USING (customer_id) JOIN churn_status ch USING (customer_id)),
  l2 AS (SELECT DISTINCT customer_id, split FROM model_scores),
  t AS (SELECT v.churn_flag FROM v JOIN l2 USING (customer_id) WHERE l2.split = 'train')"""
    weights = f"""
WITH {wide}, c AS (SELECT churn_flag, count(*) AS rows FROM t GROUP BY churn_flag)
SELECT churn_flag, rows,
       CAST((SELECT count(*) FROM t) AS DOUBLE) / (2 * rows) AS balanced_weight,
       CASE WHEN churn_flag = 1 THEN CAST((SELECT count(*) FROM t WHERE churn_flag = 0) AS DOUBLE) / rows
            ELSE 1.0 END AS boosting_weight
FROM c
"""
    stats = ", ".join(
        f"avg(CAST({c} AS DOUBLE)) AS m_{c}, "
        f"CASE WHEN coalesce(stddev_pop(CAST({c} AS DOUBLE)), 0) = 0 THEN 1.0 "
        f"ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS s_{c}"
        for c in NUMERIC_FEATURES
    )
    scaled = " UNION ALL ".join(
        f"SELECT f.customer_id, '{c}' AS feature, CAST(f.{c} AS DOUBLE) AS value, "
        f"(CAST(f.{c} AS DOUBLE) - st.m_{c}) / st.s_{c} AS z FROM f, st"
        for c in NUMERIC_FEATURES
    )
    scale = f"WITH {train}, st AS (SELECT {stats} FROM tr) {scaled}"
    longs = " UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM tr WHERE {c} IS NOT NULL"
        for i, c in enumerate(CATEGORICAL_FEATURES)
    )
    onehot = f"""
WITH {train}, lv AS (SELECT DISTINCT pos, column_name, level FROM ({longs})),
ranked AS (
  SELECT pos, column_name, level, count(*) OVER (PARTITION BY column_name) AS n,
         row_number() OVER (PARTITION BY column_name ORDER BY level) AS k
  FROM lv
), kept AS (SELECT * FROM ranked WHERE n <> 2 OR k = 2)
SELECT CAST(row_number() OVER (ORDER BY pos, level) + {len(NUMERIC_FEATURES) - 1} AS INTEGER) AS slot_index,
       column_name, level, column_name || '_' || level AS slot_name
FROM kept
"""
    return {"class_weights": weights, "standard_scale": scale, "one_hot_encode": onehot}


_PREP_SQL = _prep_sql()
CLASS_WEIGHTS_SQL = _PREP_SQL["class_weights"]
STANDARD_SCALE_SQL = _PREP_SQL["standard_scale"]
ONE_HOT_ENCODE_SQL = _PREP_SQL["one_hot_encode"]

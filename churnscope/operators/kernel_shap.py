"""Model-agnostic Shapley estimates (Kernel SHAP) against k-means background centres.

For a row x, coalition z (which slots keep x's value) and background
centre b, the hybrid row takes x where z is 1 and b elsewhere; the value of
the coalition is the centre-weighted mean model output over the hybrids.
Kernel SHAP (Lundberg and Lee, 2017) fits the values with a weighted
least-squares problem under the efficiency constraint
``base + sum(phi) = f(x)``. Coalitions are drawn once (seeded, from the
Shapley kernel's size distribution, in complementary pairs) and shared by
all rows, so the solution is a fixed linear map of each row's coalition
values: ``phi = A y + f(x) g + h``, computed on the driver from the design
alone (bounded by coalitions x slots).

The model runs as a Spark transform on the hybrid rows, so any MLlib
classifier works. Hybrids are generated by two explodes (coalitions, then
centres); their outputs are averaged per (row, coalition) with map-side
partial aggregation, gathered per row, and the linear map is applied in an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.tables import ensure_checkpoint_dir

CENTRES = 25
SEED = 42


def background(matrix: DataFrame, k: int = CENTRES, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """k-means centres of a training matrix and each centre's share of the rows."""
    data = matrix.select(array_to_vector("features").alias("vec"))
    model = KMeans(k=k, seed=seed, featuresCol="vec", predictionCol="cluster").fit(data)
    centres = np.array([np.asarray(c, dtype=float) for c in model.clusterCenters()])
    sizes = model.summary.clusterSizes
    weights = np.asarray(sizes, dtype=float)
    return centres, weights / weights.sum()


def coalitions(m: int, count: int, seed: int = SEED) -> np.ndarray:
    """``count`` coalitions (0/1 rows over m slots) in complementary pairs, sizes by the Shapley kernel."""
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, m)
    prob = (m - 1) / (sizes * (m - sizes))
    prob = prob / prob.sum()
    rows = []
    while len(rows) < count:
        s = rng.choice(sizes, p=prob)
        z = np.zeros(m)
        z[rng.choice(m, size=s, replace=False)] = 1.0
        rows.append(z)
        rows.append(1.0 - z)
    return np.array(rows[:count])


def linear_map(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(A, g, h_base) with phi = A y + g (f - base) - (A 1) base, from the constrained least squares.

    The last slot is eliminated by the efficiency constraint; remaining
    slots solve an ordinary least-squares problem over the sampled
    coalitions (equal weights, since sizes were drawn from the kernel).
    """
    c, m = z.shape
    xt = z[:, :-1] - z[:, -1:]
    pinv = np.linalg.pinv(xt)  # (m-1, c)
    a = np.vstack([pinv, -pinv.sum(axis=0, keepdims=True)])  # rows for slots 0..m-1
    gz = pinv @ z[:, -1]
    g = np.concatenate([-gz, [1.0 + gz.sum()]])
    return a, g, a.sum(axis=1)


def kernel_attributions(
    rows: DataFrame,
    model,
    train_matrix: DataFrame,
    key: str = "customer_id",
    samples: int | None = None,
    k: int = CENTRES,
    seed: int = SEED,
) -> DataFrame:
    """(key, base_value, attributions) of every row of a model matrix under an MLlib classifier."""
    centres, weights = background(train_matrix, k, seed)
    m = centres.shape[1]
    z = coalitions(m, samples or 2 * m + 2, seed)
    a, g, a1 = linear_map(z)

    def score(df: DataFrame, col: str) -> DataFrame:
        scored = model.transform(df.withColumn("vec", array_to_vector(col)))
        return scored.withColumn("p", vector_to_array("probability")[1]).drop(
            "vec", "rawPrediction", "probability", "prediction"
        )

    centre_rows = train_matrix.sparkSession.createDataFrame(
        [(float(w), c.tolist()) for w, c in zip(weights, centres)], "w double, features array<double>"
    )
    base = float(score(centre_rows, "features").agg(F.sum(F.col("w") * F.col("p"))).collect()[0][0])

    zs = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in z])
    cs = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in centres])
    ws = F.array(*[F.lit(float(w)) for w in weights])
    # Row ids are materialised once (a reliable checkpoint) so both uses see the same ids.
    ensure_checkpoint_dir(rows.sparkSession)
    tagged = rows.select(key, "features").withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    own = score(tagged, "features").select("_rid", key, F.col("p").alias("_fx"))
    hybrid = (
        tagged.select("_rid", "features", F.explode(F.sequence(F.lit(1), F.lit(len(z)))).alias("_c"))
        .select("_rid", "features", "_c", F.explode(F.sequence(F.lit(1), F.lit(len(centres)))).alias("_b"))
        .select(
            "_rid",
            "_c",
            F.element_at(ws, F.col("_b")).alias("_w"),
            F.transform(
                "features",
                lambda xv, i: F.when(F.element_at(F.element_at(zs, F.col("_c")), i + 1) > 0.5, xv).otherwise(
                    F.element_at(F.element_at(cs, F.col("_b")), i + 1)
                ),
            ).alias("_h"),
        )
    )
    values = (
        score(hybrid, "_h")
        .groupBy("_rid", "_c")
        .agg(F.sum(F.col("_w") * F.col("p")).alias("_y"))
        .groupBy("_rid")
        .agg(F.array_sort(F.collect_list(F.struct("_c", "_y"))).alias("_ys"))
        .select("_rid", F.transform("_ys", lambda s: s["_y"]).alias("_y"))
    )
    joined = values.join(own, "_rid")

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(y: pd.Series, fx: pd.Series) -> pd.Series:
        ys = np.stack(y.to_numpy())
        f = fx.to_numpy()[:, None]
        phi = ys @ a.T + (f - base) * g[None, :] - base * a1[None, :]
        return pd.Series(list(phi))

    return joined.select(key, F.lit(base).alias("base_value"), solve("_y", "_fx").alias("attributions"))

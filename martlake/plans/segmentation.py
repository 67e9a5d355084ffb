"""Customer segmentation: scaling, projection, three clusterings, scores and personas.

The feature table is checkpointed once with a row id and its standardized
vector, so the iterative fits and the several scoring passes read a fixed,
materialised input instead of rebuilding the features each time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.columns import round_half_even
from martlake.operators import clustering as cl
from martlake.schemas import NUMERIC_FEATURES
from martlake.session import checkpoint_root, materialize

K = 3
SEED = 42
DIM = len(NUMERIC_FEATURES)


class Segmentation:
    """Feature rows with a stable row id and their standardized vectors."""

    def __init__(self, features: DataFrame, scaler: cl.Scaler | None = None):
        checkpoint_root(features.sparkSession)
        # A layout that depends only on the rows (hash partitions, sorted within),
        # so seeded fits see the same partitions in the same order on every run;
        # materialised once, before the scaler and the fits read it.
        parts = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        cols = features.columns
        base = features.repartition(parts, *cols).sortWithinPartitions(*cols) \
            .withColumn("_id", F.monotonically_increasing_id())
        base = materialize(base, "segmentation")
        self.scaler = scaler or cl.fit_scaler(base, NUMERIC_FEATURES)
        self.features = base.drop("_id")
        self.rows = cl.with_vector(base, self.scaler)
        self._kmeans = None

    def kmeans(self):
        """(labelled rows, model, centres) of k-means with k=3, seed 42."""
        if self._kmeans is None:
            model, centres = cl.fit_kmeans(self.rows, K, SEED, 300)
            labelled = materialize(self.rows.withColumn("cluster", cl.nearest_centre(centres)), "segments")
            self._kmeans = (labelled, model, centres)
        return self._kmeans

    def minibatch(self):
        centres = cl.minibatch_kmeans(self.rows, K, 1024, SEED)
        return materialize(self.rows.withColumn("cluster", cl.nearest_centre(centres)), "segments"), centres

    def birch(self, threshold: float = 0.5):
        subs = cl.birch_subclusters(self.rows, threshold)
        labels = cl.ward_merge(subs, K)
        centres = [s[1] / s[0] for s in subs]
        labelled = materialize(cl.assign_nearest(self.rows, centres, labels), "segments")
        return labelled, subs, labels


def scaler_report(spark: SparkSession, scaler: cl.Scaler) -> DataFrame:
    rows = [(f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(scaler.features, scaler.means, scaler.scales))]
    return spark.createDataFrame(rows, "feature string, position long, mean double, scale double")


def pca_report(spark: SparkSession, components, ratios) -> DataFrame:
    rows = [(i + 1, f, float(comp[j]), float(ratios[i]))
            for i, comp in enumerate(components) for j, f in enumerate(NUMERIC_FEATURES)]
    return spark.createDataFrame(rows, "component long, feature string, loading double, explained_variance_ratio double")


def segments(labelled: DataFrame, centres=None) -> DataFrame:
    """Per cluster: size and centroid (member means, or the given centres)."""
    summary = cl.cluster_summary(labelled, DIM)
    if centres is not None:
        lookup = F.element_at(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]),
                              (F.col("cluster") + 1).cast("int"))
        summary = summary.withColumn("centroid", lookup)
    return summary.select(F.col("cluster").cast("long").alias("cluster"), F.col("size").cast("long").alias("size"),
                          "centroid")


def silhouette(labelled: DataFrame, sample_rows: int | None = None, seed: int = SEED) -> DataFrame:
    """Mean silhouette, exact over all rows or over a seeded sample of rows (distances
    still measured against all rows)."""
    rows = labelled
    if sample_rows is not None:
        # Seeded uniform sample by a hash of the row's content (not its position).
        rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in labelled.columns if not c.startswith("_")])
        rows = labelled.withColumn("_r", rank).orderBy("_r", "_id").limit(sample_rows).drop("_r")
        sums = cl.sample_distance_sums(rows, labelled, K)
    else:
        sums = cl.distance_sums(rows, labelled, K)
    values = cl.silhouette_values(rows, sums, K)
    out = values.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("sampled_rows"))
    return out if sample_rows is not None else out.select("silhouette")


def silhouettes(labelled: list[DataFrame]) -> list[float]:
    """Exact mean silhouettes of several labellings of the same rows, whose distances are computed once."""
    names = [f"cluster_{i}" for i in range(len(labelled))]
    rows = labelled[0].select("_id", cl.VEC, F.col("cluster").alias(names[0]))
    for name, other in zip(names[1:], labelled[1:]):
        rows = rows.join(other.select("_id", F.col("cluster").alias(name)), "_id")
    rows = materialize(rows, "labels")
    joined = rows.select("_id", *names).join(cl.distance_sums(rows, rows, K, label=names), "_id")
    return list(joined.agg(*[F.avg(cl.silhouette_value(K, name, i * K)) for i, name in enumerate(names)]).first())


def quality_scores(labelled: DataFrame, model: str, silhouette: float | None = None) -> DataFrame:
    """The three scores of one model; its silhouette is computed unless given."""
    spark = labelled.sparkSession
    sil = silhouettes([labelled])[0] if silhouette is None else silhouette
    ch = cl.calinski_harabasz(labelled, DIM)
    db = cl.davies_bouldin(labelled, DIM)
    return spark.createDataFrame([(model, sil, ch, db)],
                                 "model string, silhouette double, calinski_harabasz double, davies_bouldin double")


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Per (cluster, feature): size, share, mean of raw values, z of the mean across clusters."""
    total = labelled.count()
    per = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                          *[F.avg(c).alias(c) for c in NUMERIC_FEATURES])
    long = per.select("cluster", "size", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("mean")) for c in NUMERIC_FEATURES
    ])).alias("_s")).select("cluster", "size", "_s.feature", "_s.mean")
    w = Window.partitionBy("feature")
    sd = F.stddev_samp("mean").over(w)
    z = F.when(sd > 0, (F.col("mean") - F.avg("mean").over(w)) / sd)
    return long.select(F.col("cluster").cast("long").alias("cluster"), "feature", F.col("size").cast("long").alias("size"),
                       (F.col("size") / F.lit(float(total))).alias("share"), "mean", z.alias("z"))


def cluster_mix(labelled: DataFrame, col: str) -> DataFrame:
    """Share of each value of ``col`` (exact, null included) within each cluster."""
    counts = labelled.groupBy("cluster", col).agg(F.count(F.lit(1)).alias("customers"))
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy("cluster"))
    return counts.select(F.col("cluster").cast("long").alias("cluster"), col,
                         F.col("customers").cast("long").alias("customers"), share.alias("share"))


def cluster_state_mix(labelled: DataFrame, top: int = 5) -> DataFrame:
    """Share of each of the ``top`` most common states within each cluster's non-null states."""
    states = labelled.where(F.col("customer_state").isNotNull())
    top_states = states.groupBy("customer_state").agg(F.count(F.lit(1)).alias("_n")) \
        .orderBy(F.col("_n").desc(), F.col("customer_state").asc()).limit(top).select("customer_state")
    names = [r.customer_state for r in top_states.collect()]
    if not names:
        return labelled.sparkSession.createDataFrame([], "cluster long, customer_state string, share double")
    per = states.groupBy("cluster", "customer_state").agg(F.count(F.lit(1)).alias("_n"))
    totals = states.groupBy("cluster").agg(F.count(F.lit(1)).alias("_t"))
    grid = labelled.select("cluster").distinct() \
        .select("cluster", F.explode(F.array(*[F.lit(n) for n in names])).alias("customer_state"))
    out = grid.join(per, ["cluster", "customer_state"], "left").join(totals, "cluster", "left")
    return out.select(F.col("cluster").cast("long").alias("cluster"), "customer_state",
                      F.coalesce(F.try_divide(F.col("_n"), F.col("_t")), F.lit(0.0)).alias("share"))


def personas(labelled: DataFrame) -> DataFrame:
    """VIP, core or at-risk per cluster from z-scored mean monetary, frequency and recency."""
    rows = labelled.groupBy("cluster").agg(
        round_half_even(F.avg("monetary"), 2).alias("m"), round_half_even(F.avg("frequency"), 2).alias("f"),
        round_half_even(F.avg("recency"), 2).alias("r")).collect()
    return persona_table(labelled.sparkSession, [(r.cluster, r.m, r.f, r.r) for r in rows])


def persona_table(spark: SparkSession, means) -> DataFrame:
    """Names clusters from (cluster, monetary, frequency, recency) means (k rows)."""
    import numpy as np

    def z(values):
        v = np.asarray([np.nan if x is None else x for x in values], dtype=float)
        sd = np.nanstd(v)
        return np.zeros(len(v)) if not sd or np.isnan(sd) else (v - np.nanmean(v)) / sd

    ids = [m[0] for m in means]
    score = z([m[1] for m in means]) + z([m[2] for m in means]) - z([m[3] for m in means])
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    vip = max(order, key=lambda i: (score[i], -ids[i]))
    risk = min(order, key=lambda i: (score[i], ids[i]))
    out = []
    for i in order:
        name = "VIP" if i == vip else ("at-risk" if i == risk else "core")
        out.append((int(ids[i]), float(score[i]), name))
    return spark.createDataFrame(out, "cluster long, score double, persona string")


def save_parameters(path: str, scaler: cl.Scaler, centres, components, ratios, spark: SparkSession) -> None:
    """Save scaling, k-means centres and projection as one JSON document under ``path``."""
    doc = json.dumps({"scaler": json.loads(scaler.to_json()), "centres": centres,
                      "components": components, "ratios": ratios})
    spark.createDataFrame([(doc,)], "params string").coalesce(1).write.mode("overwrite").text(path)


def load_parameters(spark: SparkSession, path: str):
    rows = spark.read.text(path).collect()
    if not rows:
        raise FileNotFoundError(f"no saved parameters at {path}")
    doc = json.loads(rows[0][0])
    return (cl.Scaler(doc["scaler"]["features"], doc["scaler"]["means"], doc["scaler"]["scales"]),
            doc["centres"], doc["components"])


def score(features: DataFrame, scaler: cl.Scaler, centres, components) -> DataFrame:
    """The 17 feature columns plus nearest-centre cluster and two projection coordinates."""
    vec = cl.with_vector(features, scaler)
    pcs = cl.project(components)
    return vec.select(*features.columns, cl.nearest_centre(centres).alias("cluster"),
                      pcs[0].alias("pc1"), pcs[1].alias("pc2"))

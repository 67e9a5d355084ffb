"""Scaling, projection, clustering and cluster-quality operators on numeric columns.

Points are kept as an ``array<double>`` column. Fitting reads only bounded
summaries back to the driver: means and deviations (one value per feature),
a features-by-features covariance matrix, k centres, or a capped set of BIRCH
subcluster summaries. Assignment to centres is a built-in expression or a
NumPy batch function with the centres shipped in the closure (k x features
numbers), so scoring never shuffles.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from martlake.session import materialize

VEC = "_x"


@dataclass
class Scaler:
    features: list
    means: list
    scales: list

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "means": self.means, "scales": self.scales})

    @staticmethod
    def from_json(text: str) -> "Scaler":
        d = json.loads(text)
        return Scaler(d["features"], d["means"], d["scales"])


def fit_scaler(df: DataFrame, features) -> Scaler:
    """Means and population deviations (1 where a deviation is 0); nulls count as 0."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    row = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(filled)],
                 *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)]).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(features))]
    scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(features))]
    return Scaler(list(features), means, scales)


def with_vector(df: DataFrame, scaler: Scaler, name: str = VEC) -> DataFrame:
    """Add the standardized feature vector as an array<double> column."""
    parts = [(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)
             for c, m, s in zip(scaler.features, scaler.means, scaler.scales)]
    return df.withColumn(name, F.array(*parts))


def covariance_matrix(df: DataFrame, dim: int, col: str = VEC) -> np.ndarray:
    """Sample covariance of the vector column: one aggregation of dim*(dim+1)/2 co-moments."""
    aggs = [F.covar_samp(F.col(col)[i], F.col(col)[j]).alias(f"c{i}_{j}") for i in range(dim) for j in range(i, dim)]
    row = df.agg(*aggs).first()
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return cov


def fit_pca(df: DataFrame, dim: int, k: int = 2, col: str = VEC):
    """Top-k unit eigenvectors of the covariance (largest coefficient made positive) and
    their explained variance ratios."""
    values, vectors = np.linalg.eigh(covariance_matrix(df, dim, col))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = []
    for i in range(k):
        v = vectors[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v.tolist())
    total = values.sum()
    ratios = [float(values[i] / total) if total > 0 else float("nan") for i in range(k)]
    return comps, ratios


def squared_distance(centre, col: str = VEC) -> Column:
    """Squared Euclidean distance of the vector to ``centre``, spelled out as plain arithmetic, which Spark compiles."""
    return sum(((F.col(col)[i] - F.lit(float(v))) * (F.col(col)[i] - F.lit(float(v))) for i, v in enumerate(centre)), F.lit(0.0))


def nearest_centre(centres, col: str = VEC) -> F.Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    best = None
    for j, c in enumerate(centres):
        item = F.struct(squared_distance(c, col).alias("d"), F.lit(j).alias("j"))
        best = item if best is None else F.least(best, item)
    return best.getField("j").cast("long")


def project(components, col: str = VEC) -> list:
    """Dot products of the vector with each component (input is already centred)."""
    return [F.aggregate(F.zip_with(F.col(col), F.array(*[F.lit(float(v)) for v in comp]), lambda a, b: a * b),
                        F.lit(0.0), lambda acc, x: acc + x) for comp in components]


def fit_kmeans(df: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 300, col: str = VEC):
    """Lloyd's k-means (k-means|| start) run to exact convergence or ``max_iter``."""
    vectors = df.select(array_to_vector(F.col(col)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vectors)
    return model, [c.tolist() for c in model.clusterCenters()]


def cluster_summary(labelled: DataFrame, dim: int, label: str = "cluster", col: str = VEC) -> DataFrame:
    """Per cluster: size and member mean vector."""
    return labelled.groupBy(label).agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.avg(F.col(col)[i]) for i in range(dim)]).alias("centroid"))


def minibatch_kmeans(df: DataFrame, k: int = 3, batch_size: int = 1024, seed: int = 42, max_steps: int = 100,
                     batches_per_scan: int = 20, col: str = VEC, tol: float = 1e-7):
    """Mini-batch k-means with per-centre learning rates (count-weighted centre updates).

    Rows are dealt into batches by a seeded hash; each Spark scan brings
    ``batches_per_scan`` batches (a bounded sample) to the driver, where the
    sequential centre updates run. Returns the final centres.
    """
    n = df.count()
    if n == 0:
        return []
    per_epoch = max(1, math.ceil(n / batch_size))
    dealt = df.select(col, (F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(per_epoch))).alias("_b"))
    rng = np.random.default_rng(seed)
    centres, counts = None, np.zeros(k)
    step = 0
    while step < max_steps:
        ids = [(step + i) % per_epoch for i in range(min(batches_per_scan, max_steps - step))]
        rows = dealt.where(F.col("_b").isin(ids)).collect()
        by_batch = {}
        for r in rows:
            by_batch.setdefault(r["_b"], []).append(r[col])
        moved = 0.0
        for b in ids:
            x = np.asarray(by_batch.get(b, []), dtype=float)
            step += 1
            if len(x) == 0:
                continue
            if centres is None:
                centres = _kmeans_pp(x, k, rng)
            d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
            labels = d.argmin(1)
            old = centres.copy()
            for j in range(k):
                members = x[labels == j]
                if len(members):
                    counts[j] += len(members)
                    centres[j] += (members.sum(0) - len(members) * centres[j]) / counts[j]
            moved = float(((centres - old) ** 2).sum())
        if centres is not None and moved < tol and step >= per_epoch:
            break
    return centres.tolist()


def _kmeans_pp(x: np.ndarray, k: int, rng) -> np.ndarray:
    first = rng.integers(len(x))
    centres = [x[first]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.asarray(centres)[None]) ** 2).sum(-1), axis=1)
        total = d.sum()
        idx = rng.choice(len(x), p=d / total) if total > 0 else rng.integers(len(x))
        centres.append(x[idx])
    return np.asarray(centres, dtype=float)


def birch_subclusters(df: DataFrame, threshold: float = 0.5, cap: int = 300, col: str = VEC) -> list:
    """Clustering features (rows, linear sum, square sum) of at most ``cap`` subclusters.

    A subcluster holds the rows of one cell of a grid. Its features add up, so every
    task summarises its own rows and the group-by merges the summaries. Where more than
    ``cap`` cells are filled, their side, at first ``threshold``, doubles for all tasks
    alike until few enough are left: cells of one size lie whole within those of the
    next. The cells, and thereby the result, do not depend on how rows are partitioned.
    """
    dim = df.agg(F.max(F.size(col))).first()[0]
    if not dim:
        return []
    ends = df.agg(*[f(F.col(col)[i]) for f in (F.min, F.max) for i in range(dim)]).first()
    lows, highs = np.array(ends[:dim]), np.array(ends[dim:])
    doublings = math.ceil(math.log2(max(1.0, float((highs - lows).max()) / threshold))) + 1

    cell = F.array(*[F.floor((F.col(col)[i] - F.lit(float(low))) / threshold).cast("long") for i, low in enumerate(lows)])
    sums = [F.sum(F.col(col)[i]).alias(f"_s{i}") for i in range(dim)]
    square = F.aggregate(F.col(col), F.lit(0.0), lambda a, x: a + x * x)
    cells = materialize(df.withColumn("_cell", cell).groupBy("_cell").agg(F.count(F.lit(1)).alias("_n"), *sums, F.sum(square).alias("_ss")), "birch")

    def wider(level):
        return F.transform("_cell", lambda c: F.floor(c / F.pow(F.lit(2.0), level)).cast("long"))

    levels = cells.select("_cell", F.explode(F.sequence(F.lit(0), F.lit(doublings))).alias("_level"))
    filled = levels.select("_level", wider(F.col("_level")).alias("_cell")).distinct().groupBy("_level").count()
    level = filled.where(F.col("count") <= cap).agg(F.min("_level")).first()[0]
    merged = cells.groupBy(wider(F.lit(level)).alias("_cell")).agg(F.sum("_n"), *[F.sum(f"_s{i}") for i in range(dim)], F.sum("_ss"))
    return [(float(r[1]), np.array(r[2:2 + dim]), r[-1]) for r in merged.orderBy("_cell").collect()]


def ward_merge(subclusters: list, k: int) -> np.ndarray:
    """Ward agglomeration of subcluster summaries into k groups; label per subcluster."""
    sizes = np.array([s[0] for s in subclusters], dtype=float)
    cents = np.array([s[1] / s[0] for s in subclusters])
    groups = {i: [i] for i in range(len(subclusters))}
    gsize = {i: sizes[i] for i in groups}
    gcent = {i: cents[i] for i in groups}
    while len(groups) > k:
        keys = sorted(groups)
        c = np.array([gcent[g] for g in keys])
        s = np.array([gsize[g] for g in keys])
        d2 = ((c[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        cost = (s[:, None] * s[None, :]) / (s[:, None] + s[None, :]) * d2
        np.fill_diagonal(cost, np.inf)
        i, j = np.unravel_index(np.argmin(cost), cost.shape)
        a, b = keys[min(i, j)], keys[max(i, j)]
        total = gsize[a] + gsize[b]
        gcent[a] = (gcent[a] * gsize[a] + gcent[b] * gsize[b]) / total
        gsize[a] = total
        groups[a] += groups.pop(b)
        del gsize[b], gcent[b]
    labels = np.zeros(len(subclusters), dtype=int)
    order = sorted(groups, key=lambda g: min(groups[g]))
    for lab, g in enumerate(order):
        labels[groups[g]] = lab
    return labels


def assign_nearest(df: DataFrame, centres: list, labels=None, col: str = VEC, out: str = "cluster") -> DataFrame:
    """Label each row by its nearest centre (or that centre's group label) in Arrow batches."""
    c = np.asarray(centres, dtype=float)
    lab = np.arange(len(c)) if labels is None else np.asarray(labels)
    schema = StructType(df.schema.fields + [StructField(out, LongType())])
    squares = (c * c).sum(1)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                # Squared distances less the square of the point, which is the same for all centres.
                d = squares - 2 * _matrix(pa.Table.from_batches([batch])[col]) @ c.T
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lab[d.argmin(1)], pa.int64())], schema.names)

    return df.mapInArrow(run, schema)


def members(labels, k: int) -> np.ndarray:
    """For each label column ``k`` columns of zeros, with a 1 in that of a point's cluster."""
    return np.hstack([np.asarray(lab)[:, None] == np.arange(k) for lab in labels]).astype(float)


def add_distances(x: np.ndarray, y: np.ndarray, of_x: np.ndarray | None, of_y: np.ndarray, to_x: np.ndarray, to_y: np.ndarray | None = None) -> None:
    """Adds to ``to_x`` the Euclidean distances from each ``x`` to the members ``of_y`` of the
    clusters, and to ``to_y`` those from each ``y`` to the members ``of_x``, in tiles that fit a processor's cache."""
    left = np.column_stack([x, (x * x).sum(1), np.ones(len(x))])
    right = np.column_stack([-2 * y, np.ones(len(y)), (y * y).sum(1)])
    for a in range(0, len(x), 128):
        for b in range(0, len(y), 512):
            d = left[a:a + 128] @ right[b:b + 512].T
            np.sqrt(np.maximum(d, 0.0, out=d), out=d)
            to_x[a:a + 128] += d @ of_y[b:b + 512]
            if to_y is not None:
                to_y[b:b + 512] += d.T @ of_x[a:a + 128]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The rows of an array<double> column, which are equally long."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks] or [np.zeros(0)]).reshape(len(column), -1)


def _with_sizes(sums: DataFrame, points: DataFrame, k: int, labels) -> DataFrame:
    """Adds the sizes of the clusters as cnt0, cnt1, ..."""
    sizes = points.agg(*[F.count_if(F.col(c) == j) for c in labels for j in range(k)]).first()
    return sums.select("*", *[F.lit(n).alias(f"cnt{j}") for j, n in enumerate(sizes)])


def distance_sums(rows: DataFrame, points: DataFrame, k: int, block_rows: int = 1 << 19,
                  col: str = VEC, label="cluster", key: str = "_id") -> DataFrame:
    """For each row: sum of Euclidean distances to the points of every cluster, and counts.

    ``rows`` are among the ``points``. With several columns in ``label``, sums and counts
    of the first one's clusters come first; all of them share the distances.

    Points are dealt into blocks. Every two blocks meet once, in a group of their own,
    which adds up their distances for the points of both. Work is quadratic, as the exact
    score is, but a task holds two blocks, and each point is copied once per block only.
    """
    labels = [label] if isinstance(label, str) else list(label)
    n, width = points.count(), k * len(labels)
    # Some dozen groups keep all tasks busy, if there are rows enough; more blocks would copy each point more often.
    blocks = max(1, math.ceil(n / block_rows), min(8, n // 4096))
    own, other = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = points.select(key, col, *labels, own.alias("_own"), other.alias("_other")) \
        .withColumns({"_a": F.least("_own", "_other"), "_b": F.greatest("_own", "_other")}).drop("_other")

    def meet(block: pa.Table) -> pa.Table:
        x, of, sums = _matrix(block[col]), members([block[c].to_numpy() for c in labels], k), np.zeros((len(block), width))
        first = block["_own"].to_numpy() == block["_a"][0].as_py()
        if first.all() and block["_a"][0] == block["_b"][0]:
            add_distances(x, x, None, of, sums)
        else:
            to_first, to_second = sums[first], sums[~first]
            add_distances(x[first], x[~first], of[first], of[~first], to_first, to_second)
            sums[first], sums[~first] = to_first, to_second
        return pa.table([block[key].cast(pa.int64()), *sums.T], [key, *[f"sum{j}" for j in range(width)]])

    schema = f"`{key}` bigint, " + ", ".join(f"sum{j} double" for j in range(width))
    groups = blocks * (blocks + 1) // 2
    sums = dealt.repartition(groups, "_a", "_b").groupBy("_a", "_b").applyInArrow(meet, schema) \
        .groupBy(key).agg(*[F.sum(f"sum{j}").alias(f"sum{j}") for j in range(width)])
    if rows is not points:
        sums = sums.join(rows.select(key), key, "left_semi")
    return _with_sizes(sums, points, k, labels)


def sample_distance_sums(sample: DataFrame, points: DataFrame, k: int, col: str = VEC,
                         label: str = "cluster", key: str = "_id") -> DataFrame:
    """Distance sums from each row of a bounded sample to every point, per cluster.

    The sample (its size is a parameter, e.g. 20000 rows) is collected once
    and shipped with the task closure; each partition of ``points`` adds its
    distances in NumPy and emits one partial row per sample row, and a
    group-by on the sample id adds the partials. Points are never replicated.
    """
    rows = sample.select(key, col).toArrow()
    ids, x = rows[key].to_numpy(), _matrix(rows[col])

    def partial(batches):
        sums = np.zeros((len(x), k))
        for batch in batches:
            if batch.num_rows:
                part = pa.Table.from_batches([batch])
                add_distances(x, _matrix(part[col]), None, members([part[label].to_numpy()], k), sums)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, sums.T)], [key, *[f"sum{j}" for j in range(k)]])

    partials = points.select(col, label).mapInArrow(partial, f"`{key}` bigint, " + ", ".join(f"sum{j} double" for j in range(k)))
    sums = partials.groupBy(key).agg(*[F.sum(f"sum{j}").alias(f"sum{j}") for j in range(k)])
    return _with_sizes(sums, points, k, [label])


def silhouette_value(k: int, label: str = "cluster", first: int = 0) -> Column:
    """A row's silhouette from its distance sums, those of the label's clusters from ``first`` on:
    (b - a) / max(a, b); 0 in a one-row cluster."""
    pos = (F.col(label) + 1).cast("int")
    own_sum = F.element_at(F.array(*[F.col(f"sum{first + j}") for j in range(k)]), pos)
    own_cnt = F.element_at(F.array(*[F.col(f"cnt{first + j}") for j in range(k)]), pos)
    a = F.try_divide(own_sum, own_cnt - 1)
    others = [F.when((F.col(label) != j) & (F.col(f"cnt{first + j}") > 0), F.col(f"sum{first + j}") / F.col(f"cnt{first + j}"))
              for j in range(k)]
    b = F.least(*others) if len(others) > 1 else others[0]
    s = F.when(own_cnt <= 1, F.lit(0.0)).otherwise(F.try_divide(b - a, F.greatest(a, b)))
    return F.coalesce(s, F.lit(0.0))


def silhouette_values(rows: DataFrame, sums: DataFrame, k: int, label: str = "cluster", key: str = "_id") -> DataFrame:
    """Per-row silhouette from distance sums."""
    return rows.select(key, label).join(sums, key).select(key, silhouette_value(k, label).alias("s"))


def calinski_harabasz(labelled: DataFrame, dim: int, label: str = "cluster", col: str = VEC) -> float:
    """(between / (k - 1)) / (within / (n - k)); 1 when the within sum is 0."""
    summary = cluster_summary(labelled, dim, label, col).collect()
    k = len(summary)
    n = sum(r["size"] for r in summary)
    overall = sum(np.asarray(r["centroid"]) * r["size"] for r in summary) / n
    between = sum(r["size"] * float(((np.asarray(r["centroid"]) - overall) ** 2).sum()) for r in summary)
    cents = {r[label]: r["centroid"] for r in summary}
    within = _within(labelled, cents, label, col, squared=True).agg(F.sum("_d")).first()[0] or 0.0
    if k < 2:
        return float("nan")
    if within == 0:
        return 1.0
    return (between / (k - 1)) / (within / (n - k))


def _within(labelled: DataFrame, cents: dict, label: str, col: str, squared: bool) -> DataFrame:
    sq = F.coalesce(*[F.when(F.col(label) == j, squared_distance(cents[j], col)) for j in sorted(cents)])
    return labelled.select(label, (sq if squared else F.sqrt(sq)).alias("_d"))


def davies_bouldin(labelled: DataFrame, dim: int, label: str = "cluster", col: str = VEC) -> float:
    """Mean over clusters of the worst (S_i + S_j) / d(c_i, c_j); a zero distance gives 0."""
    summary = cluster_summary(labelled, dim, label, col).collect()
    cents = {r[label]: np.asarray(r["centroid"]) for r in summary}
    spread = {r[label]: r["s"] for r in _within(labelled, {j: c.tolist() for j, c in cents.items()}, label, col,
                                                   squared=False).groupBy(label).agg(F.avg("_d").alias("s")).collect()}
    ids = sorted(cents)
    if len(ids) < 2:
        return float("nan")
    worst = []
    for i in ids:
        ratios = []
        for j in ids:
            if i == j:
                continue
            d = float(np.sqrt(((cents[i] - cents[j]) ** 2).sum()))
            ratios.append(0.0 if d == 0 else (spread[i] + spread[j]) / d)
        worst.append(max(ratios))
    return float(np.mean(worst))

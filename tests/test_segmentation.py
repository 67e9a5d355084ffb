"""Scaling, clustering and cluster scores against NumPy, hand cases and model laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.jobs import segmentation as jobs
from martlake.operators import clustering as cl
from martlake.plans import segmentation as seg


def labelled_points(spark, points, labels):
    rows = [(i, int(lab), [float(v) for v in np.atleast_1d(p)]) for i, (p, lab) in enumerate(zip(points, labels))]
    return spark.createDataFrame(rows, "_id long, cluster long, _x array<double>")


def brute_silhouette(x, labels):
    x = np.asarray(x, dtype=float).reshape(len(labels), -1)
    labels = np.asarray(labels)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == j].mean() for j in set(labels) if j != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def test_scores_hand_case(spark):
    df = labelled_points(spark, [0, 2, 10, 12], [0, 0, 1, 1])
    sums = cl.distance_sums(df, df, 2, block_rows=2)
    sil = cl.silhouette_values(df, sums, 2).agg(F.avg("s")).first()[0]
    assert sil == pytest.approx(0.797980, abs=1e-6)
    assert cl.calinski_harabasz(df, 1) == pytest.approx(50.0)
    assert cl.davies_bouldin(df, 1) == pytest.approx(0.2)


def test_blocked_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(0, 1, (40, 3)), rng.normal(4, 1, (35, 3)), rng.normal((0, 6, 0), 1, (1, 3))])
    labels = [0] * 40 + [1] * 35 + [2]
    df = labelled_points(spark, x, labels)
    sums = cl.distance_sums(df, df, 3, block_rows=16)
    got = cl.silhouette_values(df, sums, 3).agg(F.avg("s")).first()[0]
    assert got == pytest.approx(brute_silhouette(x, labels), abs=1e-9)


def test_labellings_share_one_pass_over_the_distances(spark):
    rng = np.random.default_rng(23)
    x = rng.normal(0, 1, (90, 3))
    labellings = [rng.integers(0, 3, 90).tolist() for _ in range(2)]
    frames = [labelled_points(spark, x, labels) for labels in labellings]
    assert seg.silhouettes(frames) == pytest.approx([brute_silhouette(x, labels) for labels in labellings], abs=1e-9)


def test_standardize_maps_one_and_three(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "v double")
    scaler = cl.fit_scaler(df, ["v"])
    out = [r._x[0] for r in cl.with_vector(df, scaler).orderBy("v").collect()]
    assert out == [-1.0, 1.0]


def test_personas_hand_case(spark):
    table = seg.persona_table(spark, [(0, 300.0, 3.0, 10.0), (1, 200.0, 2.0, 20.0), (2, 100.0, 1.0, 30.0)])
    assert [r.persona for r in table.orderBy("cluster").collect()] == ["VIP", "core", "at-risk"]


def _blobs(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0.0, 0.0], [10.0, 10.0], [-10.0, 10.0]])
    x = np.vstack([rng.normal(c, 0.5, (60, 2)) for c in centres])
    truth = np.repeat([0, 1, 2], 60)
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "_id long, _x array<double>")
    return df, truth


def _same_partition(found, truth):
    pairs = {}
    for f, t in zip(found, truth):
        pairs.setdefault(t, set()).add(f)
    return all(len(v) == 1 for v in pairs.values()) and len({next(iter(v)) for v in pairs.values()}) == 3


def test_models_recover_blobs(spark):
    df, truth = _blobs(spark)
    _, centres = cl.fit_kmeans(df, 3, 42)
    km = [r.cluster for r in df.withColumn("cluster", cl.nearest_centre(centres)).orderBy("_id").collect()]
    assert _same_partition(km, truth)
    mb_centres = cl.minibatch_kmeans(df, 3, 32, 42)
    mb = [r.cluster for r in df.withColumn("cluster", cl.nearest_centre(mb_centres)).orderBy("_id").collect()]
    assert _same_partition(mb, truth)
    subs = cl.birch_subclusters(df, 0.5)
    labels = cl.ward_merge(subs, 3)
    birch = [r.cluster for r in cl.assign_nearest(df, [s[1] / s[0] for s in subs], labels).orderBy("_id").collect()]
    assert _same_partition(birch, truth)


def test_rows_get_the_label_of_their_nearest_centre(spark, capsys):
    rng = np.random.default_rng(4)
    x, centres, labels = rng.normal(50, 3, (500, 4)), rng.normal(50, 3, (60, 4)), rng.integers(0, 3, 60)
    df = labelled_points(spark, x, np.zeros(500)).drop("cluster").repartition(3)
    got = [r.cluster for r in cl.assign_nearest(df, list(centres), labels).orderBy("_id").collect()]
    assert got == labels[((x[:, None] - centres[None]) ** 2).sum(-1).argmin(1)].tolist()
    assert cl.assign_nearest(df.where("_id < 0"), list(centres), labels).count() == 0
    cl.assign_nearest(df, list(centres)).explain()
    assert "MapInArrow" in capsys.readouterr().out


def test_kmeans_laws_on_feature_table(spark, odd_dir):
    out = jobs.kmeans_segments(spark, odd_dir).collect()
    s = jobs._segmentation(spark, odd_dir)
    labelled, _, centres = s.kmeans()
    pdf = labelled.select("_x", "cluster").toPandas()
    x = np.asarray(pdf["_x"].tolist())
    lab = pdf["cluster"].to_numpy()
    assert sum(r.size for r in out) == len(x)
    for r in out:
        assert np.allclose(np.asarray(r.centroid), x[lab == r.cluster].mean(0), atol=1e-4)
    cents = np.asarray([next(r.centroid for r in out if r.cluster == j) for j in range(3)])
    d = ((x[:, None] - cents[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(1) + 1e-6)


def test_pca_matches_numpy(spark, odd_dir):
    s = jobs._segmentation(spark, odd_dir)
    x = np.asarray(s.rows.select("_x").toPandas()["_x"].tolist())
    comps, ratios = cl.fit_pca(s.rows, seg.DIM, 2)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    for i in range(2):
        v = vecs[:, order[i]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(comps[i], v, atol=1e-6)
        assert ratios[i] == pytest.approx(vals[order[i]] / vals.sum(), abs=1e-9)


def test_score_customers_is_repeatable(spark, odd_dir):
    def run():
        rows = jobs.score_customers(spark, odd_dir).collect()
        return sorted((((tuple(r[:17]), r.cluster), (r.pc1, r.pc2)) for r in rows), key=repr)
    a, b = run(), run()
    assert [k for k, _ in a] == [k for k, _ in b] and len(a) > 0
    for (_, pa), (_, pb) in zip(a, b):
        assert pa == pytest.approx(pb, abs=1e-9)


def test_scoring_saved_parameters_twice_is_identical(spark, odd_dir):
    from martlake.jobs.features import feature_table
    feats = feature_table(spark, odd_dir)
    s = seg.Segmentation(feats)
    _, _, centres = s.kmeans()
    comps, ratios = cl.fit_pca(s.rows, seg.DIM, 2)
    import tempfile
    path = tempfile.mkdtemp(prefix="params-") + "/p"
    seg.save_parameters(path, s.scaler, centres, comps, ratios, spark)
    loaded = seg.load_parameters(spark, path)
    one = sorted(map(tuple, seg.score(feats, *loaded).collect()), key=repr)
    two = sorted(map(tuple, seg.score(feats, *seg.load_parameters(spark, path)).collect()), key=repr)
    assert one == two


def test_scoring_reads_the_written_features(spark, odd_dir):
    files = jobs.score_customers(spark, odd_dir).inputFiles()
    assert files and all("/segmentation-" in f for f in files)


def test_sampled_distance_sums_equal_blocked_ones(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(0, 1, (30, 2)), rng.normal(5, 1, (25, 2))])
    labels = [0] * 30 + [1] * 25
    df = labelled_points(spark, x, labels).repartition(3)
    blocked = {r._id: r for r in cl.distance_sums(df, df, 2, block_rows=8).collect()}
    sampled = {r._id: r for r in cl.sample_distance_sums(df, df, 2).collect()}
    assert set(blocked) == set(sampled)
    for i, r in blocked.items():
        assert sampled[i].sum0 == pytest.approx(r.sum0) and sampled[i].cnt1 == r.cnt1


def test_birch_caps_subclusters(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame([(i, [float(v) for v in rng.normal(0, 5, 3)]) for i in range(400)],
                               "_id long, _x array<double>").repartition(4)
    subs = cl.birch_subclusters(df, threshold=0.01, cap=20)
    assert len(subs) <= 20 and sum(s[0] for s in subs) == 400


def test_blocked_sums_with_many_blocks_match_brute_force(spark):
    rng = np.random.default_rng(13)
    x = np.vstack([rng.normal(0, 1, (150, 2)), rng.normal(3, 1, (120, 2))])
    labels = [0] * 150 + [1] * 120
    df = labelled_points(spark, x, labels).repartition(5)
    sums = cl.distance_sums(df, df, 2, block_rows=10)
    got = cl.silhouette_values(df, sums, 2).agg(F.avg("s")).first()[0]
    assert got == pytest.approx(brute_silhouette(x, labels), abs=1e-9)


def test_birch_segments_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(5)
    points = [[float(v) for v in rng.normal(i % 4, 1.5, 3)] for i in range(600)]
    df = spark.createDataFrame(list(enumerate(points)), "_id long, _x array<double>")
    found = []
    for parts in (3, 8, 13):
        subs = cl.birch_subclusters(df.repartition(parts), threshold=0.5, cap=60)
        labels = cl.ward_merge(subs, 3)
        assert len(subs) <= 60 and sum(s[0] for s in subs) == 600
        assert np.allclose(sum(s[1] for s in subs), np.sum(points, axis=0))
        found.append([r.cluster for r in cl.assign_nearest(df, [s[1] / s[0] for s in subs], labels).orderBy("_id").collect()])
    assert found[0] == found[1] == found[2] and set(found[0]) == {0, 1, 2}
    assert cl.birch_subclusters(df.where("_id < 0")) == []


def _customers(spark):
    """Six customers in two clusters; every numeric feature is the customer's number."""
    rows = [(0, "SP", "card"), (0, "SP", "card"), (0, "RJ", None), (1, "SP", "card"), (1, None, "slip"), (1, "MG", "slip")]
    features = ", ".join(f"{c} double" for c in seg.NUMERIC_FEATURES)
    return spark.createDataFrame([(*r, *[float(i)] * seg.DIM) for i, r in enumerate(rows)],
                                 f"cluster long, customer_state string, dominant_payment_type string, {features}")


def test_cluster_profile_hand_case(spark):
    got = {(r.cluster, r.feature): r for r in seg.cluster_profile(_customers(spark)).collect()}
    assert len(got) == 2 * seg.DIM
    low, high = got[(0, "monetary")], got[(1, "monetary")]
    assert (low.size, low.share, low.mean, high.mean) == (3, 0.5, 1.0, 4.0)
    assert low.z == pytest.approx(-0.5 ** 0.5) and high.z == pytest.approx(0.5 ** 0.5)


def test_cluster_mixes_hand_case(spark):
    customers = _customers(spark)
    paid = {(r.cluster, r.dominant_payment_type): (r.customers, r.share) for r in seg.cluster_mix(customers, "dominant_payment_type").collect()}
    assert paid == {(0, "card"): (2, 2 / 3), (0, None): (1, 1 / 3), (1, "card"): (1, 1 / 3), (1, "slip"): (2, 2 / 3)}
    states = {(r.cluster, r.customer_state): r.share for r in seg.cluster_state_mix(customers, 2).collect()}
    assert states == {(0, "SP"): 2 / 3, (0, "MG"): 0.0, (1, "SP"): 0.5, (1, "MG"): 0.5}


def test_quality_scores_match_their_operators(spark):
    rng = np.random.default_rng(19)
    x = np.vstack([rng.normal(4 * i, 1, (15, seg.DIM)) for i in range(3)])
    labels = np.repeat([0, 1, 2], 15)
    df = labelled_points(spark, x, labels)
    got = seg.quality_scores(df, "blobs").first()
    assert got.model == "blobs" and got.silhouette == pytest.approx(brute_silhouette(x, labels))
    means = np.array([x[labels == j].mean(0) for j in range(3)])
    within = ((x - means[labels]) ** 2).sum()
    between = 15 * ((means - x.mean(0)) ** 2).sum()
    assert got.calinski_harabasz == pytest.approx(between / 2 / (within / 42))


def test_nearest_centre_is_compiled_arithmetic(spark, capsys):
    df = spark.createDataFrame([([0.0, 1.0],), ([4.0, 4.0],), ([2.0, 2.0],)], f"{cl.VEC} array<double>")
    labelled = df.select(cl.nearest_centre([[0.0, 0.0], [4.0, 4.0]]).alias("cluster"))
    labelled.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    assert [r.cluster for r in labelled.collect()] == [0, 1, 0]

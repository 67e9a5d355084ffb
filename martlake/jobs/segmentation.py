"""Jobs that segment customers and score the segments."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlake.jobs.features import FEATURE_SOURCES, feature_table
from martlake.operators import clustering as cl
from martlake.plans import cleaning, features as fx
from martlake.plans import segmentation as seg
from martlake.session import scratch_path
from martlake.sources.tables import read_sources


def _segmentation(spark, source_dir) -> seg.Segmentation:
    return seg.Segmentation(feature_table(spark, source_dir))


def standardize_features(spark, source_dir):
    """Z-score parameters of the twelve features; saved for later scoring."""
    s = _segmentation(spark, source_dir)
    seg.save_parameters(scratch_path(spark, "scaler"), s.scaler, [], [], [], spark)
    return seg.scaler_report(spark, s.scaler)


def pca_projection(spark, source_dir):
    """First two principal components of the standardized features; saved with the scaler."""
    s = _segmentation(spark, source_dir)
    comps, ratios = cl.fit_pca(s.rows, seg.DIM, 2)
    seg.save_parameters(scratch_path(spark, "pca"), s.scaler, [], comps, ratios, spark)
    return seg.pca_report(spark, comps, ratios)


def kmeans_segments(spark, source_dir):
    """k-means with k=3, seed 42; the model is saved and every row labelled."""
    s = _segmentation(spark, source_dir)
    labelled, model, _ = s.kmeans()
    model.write().overwrite().save(scratch_path(spark, "kmeans_model"))
    return seg.segments(labelled)


def minibatch_kmeans_segments(spark, source_dir):
    """Mini-batch k-means (batches of 1024, seed 42); centres are the final ones."""
    s = _segmentation(spark, source_dir)
    labelled, centres = s.minibatch()
    seg.save_parameters(scratch_path(spark, "minibatch_kmeans"), s.scaler, centres, [], [], spark)
    return seg.segments(labelled, centres)


def birch_segments(spark, source_dir):
    """Distributed BIRCH: subcluster summaries merged by Ward linkage into three segments."""
    labelled, _, _ = _segmentation(spark, source_dir).birch()
    return seg.segments(labelled)


def silhouette_score(spark, source_dir):
    """Exact mean silhouette of the k-means clusters (Euclidean)."""
    labelled, _, _ = _segmentation(spark, source_dir).kmeans()
    return seg.silhouette(labelled)


def approx_silhouette(spark, source_dir):
    """Silhouette averaged over a seeded sample of 20000 rows, measured against all rows."""
    labelled, _, _ = _segmentation(spark, source_dir).kmeans()
    return seg.silhouette(labelled, sample_rows=20000)


def calinski_harabasz_score(spark, source_dir):
    labelled, _, _ = _segmentation(spark, source_dir).kmeans()
    return spark.createDataFrame([(cl.calinski_harabasz(labelled, seg.DIM),)], "calinski_harabasz double")


def davies_bouldin_score(spark, source_dir):
    labelled, _, _ = _segmentation(spark, source_dir).kmeans()
    return spark.createDataFrame([(cl.davies_bouldin(labelled, seg.DIM),)], "davies_bouldin double")


def compare_cluster_models(spark, source_dir):
    """Silhouette, Calinski-Harabasz and Davies-Bouldin of the three models side by side."""
    s = _segmentation(spark, source_dir)
    km, _, _ = s.kmeans()
    birch, _, _ = s.birch()
    mb, _ = s.minibatch()
    models = {"kmeans": km, "birch": birch, "minibatch_kmeans": mb}
    scores = [seg.quality_scores(labelled, name, sil) for (name, labelled), sil in zip(models.items(), seg.silhouettes(list(models.values())))]
    return scores[0].unionByName(scores[1]).unionByName(scores[2])


def cluster_profile(spark, source_dir):
    labelled, _, _ = _segmentation(spark, source_dir).kmeans()
    return seg.cluster_profile(labelled)


def cluster_payment_mix(spark, source_dir):
    labelled, _, _ = _segmentation(spark, source_dir).kmeans()
    return seg.cluster_mix(labelled, "dominant_payment_type").withColumnRenamed("customers", "customers")


def cluster_state_mix(spark, source_dir):
    labelled, _, _ = _segmentation(spark, source_dir).kmeans()
    return seg.cluster_state_mix(labelled, 5)


def customer_personas(spark, source_dir):
    labelled, _, _ = _segmentation(spark, source_dir).kmeans()
    return seg.personas(labelled)


def score_customers(spark, source_dir):
    """Fit and save scaling, k-means and projection, then load them and score every row."""
    s = _segmentation(spark, source_dir)
    _, _, centres = s.kmeans()
    comps, ratios = cl.fit_pca(s.rows, seg.DIM, 2)
    path = scratch_path(spark, "segmentation_params")
    seg.save_parameters(path, s.scaler, centres, comps, ratios, spark)
    scaler, saved_centres, saved_comps = seg.load_parameters(spark, path)
    return seg.score(s.features, scaler, saved_centres, saved_comps)


def customer_segmentation_run(spark, source_dir):
    """Clean products and orders, build features, fit scaler, projection and three models,
    save the parameters and return the personas with cluster sizes."""
    sources = read_sources(spark, source_dir, FEATURE_SOURCES)
    sources["products"] = cleaning.clean_products(sources["products"])
    sources["purchase_orders"] = cleaning.clean_orders(sources["purchase_orders"])
    s = seg.Segmentation(fx.customer_features(sources))
    labelled, model, centres = s.kmeans()
    comps, ratios = cl.fit_pca(s.rows, seg.DIM, 2)
    s.birch()
    _, mb_centres = s.minibatch()
    root = scratch_path(spark, "segmentation_run")
    model.write().overwrite().save(f"{root}/kmeans_model")
    seg.save_parameters(f"{root}/params", s.scaler, centres, comps, ratios, spark)
    seg.save_parameters(f"{root}/minibatch", s.scaler, mb_centres, [], [], spark)
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).cast("long").alias("size"))
    personas = seg.personas(labelled).join(sizes, "cluster")
    personas.write.mode("overwrite").parquet(f"{root}/personas")
    return spark.read.parquet(f"{root}/personas")

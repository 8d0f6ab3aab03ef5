"""Hand-worked results on inputs with blanks, hot keys, one value or no rows."""

import glob

import pytest
from pyspark.sql import functions as F

from tessera.operators import kmeans, records, trips
from tessera.plans import clustering, corpus
from tessera.streaming import trips as streams


def tables(spark, folder, **frames):
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_categories_with_blanks_are_reported(spark, tmp_path):
    files = [("world news/1.txt", "moon moon moon sun sun sun"), ("world news/2.txt", "sea sea sea"), ("art/1.txt", "sea sea sea")]
    files += [(f"art/{i}.txt", "oil oil oil") for i in range(2, 9)]
    root = tables(spark, tmp_path, corpus_files=spark.createDataFrame(files, "path string, text string"),
                  stop_words=spark.createDataFrame([("the",)], "word string"))
    # Of 10 documents 1 has moon: 3/6 of its terms, log10(10) = 1, so 0.5, halved over the category's 2 files.
    best = {(r.category, r.term): r.avg_tfidf for r in corpus.category_top_terms(spark, root).collect()}
    assert best["world news", "moon"] == 0.25 and best["world news", "sun"] == 0.25
    averages = {(r.category, r.term): r.avg_tfidf for r in corpus.category_avg_tfidf(spark, root).collect()}
    assert averages == {k: v for k, v in best.items()} and len(best) == 5
    assert sorted(map(tuple, corpus.doc_length_distribution(spark, root).collect())) == [(2, 9, 27), (4, 1, 6)]
    assert {r.category for r in corpus.category_top_terms_exact(spark, root).collect()} == {"world news", "art"}


def test_one_distinct_point(spark, tmp_path):
    points = spark.createDataFrame([(i, 1, 2.0, 3.0) for i in range(50)], "point_id long, label int, x1 double, x2 double")
    root = tables(spark, tmp_path, points=points)
    assert len(kmeans.kmeans_seeds(kmeans.numeric_points(points))) == 1
    assert [tuple(r) for r in clustering.kmeans_cost(spark, root).collect()] == [(50, 0.0)]
    assert {r.cluster for r in clustering.cosine_assign(spark, root).collect()} == {1}


def test_purity_of_clusters(spark, tmp_path):
    near = [(i, 1 + (i == 0), 0.0, float(i % 3)) for i in range(10)]
    far = [(10 + i, 3, 500.0 + 500 * i, 500.0) for i in range(2)]
    root = tables(spark, tmp_path, points=spark.createDataFrame([*near, *far, (99, None, 1.0, 1.0)], "point_id long, label int, x1 double, x2 double"))
    rows = clustering.kmeans_members_by_label(spark, root).collect()
    assert {r.point_id: r.label for r in rows} == {p[0]: p[1] for p in near + far}
    for cluster in {r.cluster for r in rows}:
        labels = [r.label for r in rows if r.cluster == cluster]
        assert {r.purity for r in rows if r.cluster == cluster} == {max(map(labels.count, labels)) / len(labels)}


def test_hot_age_is_split_and_still_pruned(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        people = spark.range(60_000).select("id", F.when(F.col("id") % 10 == 0, 20).otherwise(30).alias("age"))
        records.write_partitioned(people, f"{tmp_path}/by_age", "age")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(f"{tmp_path}/by_age/age=30/*.parquet")) > 1
    assert records.equality_lookup(spark.read.parquet(f"{tmp_path}/by_age"), "age", 30).count() == 54_000


def test_zones_of_any_size_and_name(spark):
    zones = spark.createDataFrame([("block", -73.99, -73.98, 40.7, 40.71), ("st. james", -80.0, -70.0, 35.0, 45.0)],
                                  "zone string, lon_min double, lon_max double, lat_min double, lat_max double")
    places = spark.createDataFrame([(1, -73.985, 40.705), (2, -80.0, 45.0), (3, -69.9, 40.0)], "id int, lon double, lat double")
    tagged = trips.zone_tag(places, zones)
    assert sorted((r.id, r.zone) for r in tagged.collect()) == [(1, "block"), (1, "st. james"), (2, "st. james")]
    counts = tagged.groupBy("zone").agg(F.count("*").alias("n")).withColumn("window_start", F.lit(0))
    assert trips.zone_hourly_report(counts, ["st. james", "block"]).collect()[0][1:] == (2, 1)


def test_snapshots_by_name_and_an_empty_feed(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    feed = str(tmp_path / "feed")
    assert streams.hourly_arrivals(spark, feed).count() == 0
    for hour in (5, 3):
        line = f"yellow,1,2023-03-15 0{hour}:00:00,2023-03-15 0{hour}:10:00,1,1.0,-73.9,40.7,1,N,-73.9,40.7" + ",1" * 8
        (tmp_path / "feed" / f"trips-{hour}.csv").write_text(line + "\n")
        streams.hourly_arrivals(spark, feed, checkpoint=f"{tmp_path}/c", out=f"{tmp_path}/o", view="arrivals")
    assert [(r.window_start.hour, r.n) for r in streams.latest_snapshot(spark, "arrivals").collect()] == [(3, 1), (5, 1)]
    with pytest.raises(ValueError):
        streams.hourly_arrivals(spark, feed, checkpoint=f"{tmp_path}/c", out=f"{tmp_path}/elsewhere")


def test_clustering_of_empty_tables(spark, tmp_path):
    root = tables(spark, tmp_path, points=spark.createDataFrame([(1, None, 2.0, 3.0)], "point_id long, label int, x1 double, x2 double"),
                  corpus_files=spark.createDataFrame([], "path string, text string"), stop_words=spark.createDataFrame([], "word string"))
    for job in (clustering.kmeans_seeds, clustering.kmeans_assign, clustering.kmeans_update, clustering.numeric_kmeans_centers,
                clustering.numeric_kmeans_members, clustering.kmeans_label_crosstab, clustering.kmeans_members_by_label,
                clustering.cosine_assign, clustering.mixed_assign, clustering.mixed_update, clustering.mixed_kmeans_match):
        assert job(spark, root).collect() == []
    assert [tuple(r) for r in clustering.kmeans_cost(spark, root).collect()] == [(0, None)]

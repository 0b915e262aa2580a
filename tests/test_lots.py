"""Forests that learn from lots of rows with equal features."""

import pytest
from pyspark.sql import functions as F

from paylens.operators import model as m


def postings(spark, n):
    """Made-up training rows with twelve different sets of features."""
    rows = spark.range(n).withColumnRenamed("id", "row_no")
    flags = [F.lit(0).alias(c) for c in m.FLAG_COLUMNS[1:]]
    rows = rows.select("row_no", (F.col("row_no") % 3).cast("double").alias("exp_years"), F.when(F.col("row_no") % 2 == 0, "南京").otherwise("北京").alias("city_clean"),
                       F.lit(2).alias("degree_value"), (F.floor(F.col("row_no") / 6) % 2).cast("int").alias(m.FLAG_COLUMNS[0]), *flags)
    noise = F.pmod(F.xxhash64("row_no"), F.lit(1000))
    return rows.withColumn(m.LABEL, 8000.0 + 3000 * F.col("exp_years") + 2000 * F.col(m.FLAG_COLUMNS[0]) + noise).withColumn("split", F.lit("train"))


def test_lots_are_as_many_as_features_not_rows(spark):
    small, large = (m.in_lots(postings(spark, n), 8) for n in (1200, 12000))
    assert small.count() == large.count() == 12 * 8
    for rows, n in ((small, 1200), (large, 12000)):
        total, pay = rows.agg(F.sum(m.WEIGHT), F.sum(F.col(m.WEIGHT) * F.col(m.LABEL))).first()
        assert total == n and pay == pytest.approx(postings(spark, n).agg(F.sum(m.LABEL)).first()[0])


def test_few_rows_stay_as_they_are(spark):
    rows = postings(spark, 90)
    got = m.in_lots(rows, 8)
    assert {r[m.WEIGHT] for r in got.collect()} == {1.0}
    assert sorted(got.drop(m.WEIGHT).collect()) == sorted(rows.drop("split").select("row_no", *m.FEATURE_INPUT, m.LABEL).collect())


def test_a_forest_learns_the_mean_pay_of_equal_features(spark):
    rows = postings(spark, 12000)
    found = m.fit_salary_model(rows, m.ForestParams(num_trees=20, max_depth=5)).predict(rows)
    means = found.groupBy(*m.FEATURE_INPUT).agg(F.avg(m.LABEL).alias("mean"), F.min("prediction").alias("low"), F.max("prediction").alias("high")).collect()
    assert len(means) == 12 and all(r.low == r.high == pytest.approx(r["mean"], rel=0.01) for r in means)


def test_rows_with_equal_nulls_are_scored(spark):
    rows = postings(spark, 120)
    unknown = rows.withColumns({"city_clean": F.lit(None).cast("string"), "degree_value": F.lit(None).cast("int")})
    got = m.fit_salary_model(rows, m.ForestParams(num_trees=2, max_depth=3)).predict(unknown)
    assert got.where("unseen_city and unseen_degree and prediction > 8000").count() == 120


def test_different_features_are_scored_on_all_cores(spark, monkeypatch):
    rows = postings(spark, 1200)
    model, tasks = m.fit_salary_model(rows, m.ForestParams(num_trees=2, max_depth=3)), []

    class Counting:
        def transform(self, kinds):
            tasks.append(kinds.rdd.getNumPartitions())
            return kinds.withColumn("prediction", F.lit(1.0))

    monkeypatch.setattr(m.SalaryModel, "forest", Counting())
    assert model.predict(rows).count() == 1200
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_a_large_forest_is_fitted_in_small_parts(spark, monkeypatch):
    """Each fit sums up all nodes of its trees in every partition, so it has few of both."""
    rows, fits, forest = postings(spark, 1200), [], m.forest

    def watched(params):
        fits.append((params.num_trees, params.seed))
        return forest(params)

    monkeypatch.setattr(m, "forest", watched)
    model = m.fit_salary_model(rows, m.ForestParams(num_trees=60, max_depth=3))
    assert sorted(n for n, _ in fits) == [10, 25, 25] and len({seed for _, seed in fits}) == 3
    trees = model.forest.trees
    assert model.forest.getNumTrees == len(trees) == 60 and len({t.toDebugString.split("\n", 1)[1] for t in trees}) > 50
    assert model.forest.getOrDefault("maxDepth") == 3 and model.forest.getOrDefault("labelCol") == m.LABEL
    scored = model.forest.transform(m.encode(model.features, rows.limit(1))).first()
    assert scored["prediction"] == pytest.approx(sum(t.predict(scored["features"]) for t in trees) / 60)

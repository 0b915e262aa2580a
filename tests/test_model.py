"""The salary model: exact split, features, forest invariants and persistence."""

import math
import os

from pyspark.sql import functions as F

from paylens.operators import model as m
from paylens.plans import model as jobs


def test_exact_split_counts_and_stability(spark):
    df = spark.range(0, 5003).withColumnRenamed("id", "row_no")
    a = m.exact_split(df, "row_no")
    assert a.where("split = 'test'").count() == math.ceil(0.2 * 5003)
    b = m.exact_split(df.repartition(7), "row_no", leaf_rows=50)
    assert sorted(a.collect()) == sorted(b.collect())
    c = m.exact_split(df, "row_no", seed=7)
    assert sorted(a.collect()) != sorted(c.collect())


def test_feature_names(spark, small_dir):
    names = [r["feature"] for r in jobs.one_hot_features(spark, small_dir).orderBy("position").collect()]
    assert names[:10] == ["exp_years", "has_Python", "has_SQL", "has_Excel", "has_Tableau", "has_PowerBI",
                          "has_Spark", "has_Hadoop", "has_Machine Learning", "has_Java"]
    cities = [n for n in names if n.startswith("city_clean_")]
    assert cities == sorted(cities)
    assert "degree_value_0" not in names
    fm = jobs.feature_matrix(spark, small_dir)
    row = fm.first()
    assert len(row["features"]) == len(names)
    sums = fm.select(F.aggregate(F.slice("features", 11, len(names) - 10), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert {r["s"] for r in sums.collect()} == {2.0}


def test_forest_invariants_and_roundtrip(spark, small_dir, scratch):
    model, rows = jobs.trained_model(spark, small_dir)
    scores = m.evaluate(model.predict(rows)).first()
    assert scores["n_test"] == math.ceil(0.2 * rows.count())
    assert scores["r2_test"] > 0 and scores["r2_train"] <= 1 and scores["mae_test"] >= 0
    imp = model.forest.featureImportances.toArray()
    assert imp.min() >= 0 and imp.sum() <= 1 + 1e-9
    path = os.path.join(scratch, "model")
    m.save_model(spark, model, path)
    m.save_model(spark, model, path, replace=True)
    loaded = m.load_model(spark, path)
    assert loaded.feature_names == model.feature_names
    a = model.predict(rows).select("row_no", "prediction").collect()
    b = loaded.predict(rows).select("row_no", "prediction").collect()
    assert sorted(a) == sorted(b)

    # Made-up profiles: order and repetition of skills do not matter; unseen values are flagged.
    profiles = spark.createDataFrame(
        [
            (1, "南京", "本科", 3.0, ["Python", "SQL"]),
            (2, "南京", "本科", 3.0, ["SQL", "Python", "SQL"]),
            (3, "火星", "MBA", 3.0, ["python", "Go"]),
            (4, "南京", "本科", None, None),
        ],
        "profile_id long, city string, degree string, exp_years double, skills array<string>",
    )
    scored = {r["profile_id"]: r for r in m.score_profiles(loaded, profiles).collect()}
    assert scored[1]["monthly_salary"] == scored[2]["monthly_salary"]
    assert scored[3]["unseen_city"] and scored[3]["unseen_degree"]
    assert scored[4]["monthly_salary"] is None
    lo, hi = rows.agg(F.min("avg_salary"), F.max("avg_salary")).first()
    for r in scored.values():
        if r["monthly_salary"] is not None:
            assert math.floor(lo) <= r["monthly_salary"] <= hi
            assert 13 * r["monthly_salary"] <= r["annual_salary"] <= 13 * r["monthly_salary"] + 12


def test_error_by_city_matches_predictions(spark, small_dir):
    model, rows = jobs.trained_model(spark, small_dir)
    scored = model.predict(rows).where("split = 'test'").select("city_clean", "avg_salary", "prediction").collect()
    got = {r["city_clean"]: r for r in m.error_by_city(model.predict(rows)).collect()}
    by_city = {}
    for r in scored:
        by_city.setdefault(r["city_clean"], []).append(abs(r["avg_salary"] - r["prediction"]))
    assert set(got) == set(by_city)
    for city, errs in by_city.items():
        assert got[city]["n_test"] == len(errs)
        assert math.isclose(got[city]["mae"], sum(errs) / len(errs), rel_tol=1e-9)


def test_forest_does_not_depend_on_input_partitions(spark, small_dir):
    split = m.exact_split(jobs.stored_training_rows(spark, small_dir), "row_no")
    params = m.ForestParams(num_trees=5, max_depth=4, partitions=3)
    first, second = (m.fit_salary_model(split.repartition(n), params).forest.toDebugString for n in (2, 7))
    assert first.split("\n", 1)[1] == second.split("\n", 1)[1]

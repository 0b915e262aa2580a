"""Salary model jobs: training data, features, split, forest, scores and profile scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens import vocab
from paylens.operators import model as m
from paylens.operators import quality
from paylens.operators.pay_effects import pay_effects
from paylens.plans.cards import dated_clean_postings
from paylens.plans.postings import clean_table
from paylens.session import stored_rows, work_dir
from paylens.sources.tables import place_for, read_table

log = logging.getLogger("paylens")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the clean postings."""
    return m.training_set(clean_table(spark, data_dir))


def stored_training_rows(spark: SparkSession, data_dir: str, observation: Observation | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Training rows, stored once: the split makes several passes over them and
    none of them should re-parse the raw postings.  With ``observation``, the
    clean and training row counts of the training guards are collected during
    the same write.  ``clean`` replaces the clean postings of ``data_dir``."""
    clean = clean_table(spark, data_dir) if clean is None else clean
    if observation is not None:
        training = (F.col("degree_value") > 0) & (F.col(m.LABEL) < vocab.BAND_HIGH)
        clean = clean.observe(
            observation,
            F.count(F.lit(1)).alias("n_clean"),
            F.count_if(training).alias("n_training"),
            F.count_if(training & (F.col("degree_value") == 0)).alias("n_degree0"),
        )
    return stored_rows(m.training_set(clean), "training")


def split_training_rows(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The training rows with their side of the split, both stored; the guards are checked on the way."""
    obs = Observation("training_guards")
    rows = stored_training_rows(spark, data_dir, observation=obs, clean=clean)
    counts = obs.get
    quality.enforce_training_guards(
        {
            "n_clean": counts["n_clean"],
            "n_training": counts["n_training"],
            "ok": min(counts["n_clean"], counts["n_training"]) >= vocab.MIN_TRAINING_ROWS,
            "degree0_features": counts["n_degree0"] > 0,
        }
    )
    return stored_rows(m.exact_split(rows, "row_no"), "training-split")


def trained_model(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None, clean: DataFrame | None = None) -> tuple[m.SalaryModel, DataFrame]:
    """Store and split the training rows and fit the forest; returns the model and the split rows."""
    split = split_training_rows(spark, data_dir, clean)
    return m.fit_salary_model(split, params), split


def compare_forest_settings(spark: SparkSession, data_dir: str, settings: Sequence[tuple[int, int]] = ((200, 5), (200, 10), (200, 15)), path: str | None = None) -> DataFrame:
    """Scores of a forest for each of ``settings`` (trees and depth limit) on one split. The
    best one by test R² (then the smaller one) is saved as the newest version at ``path``."""
    rows = split_training_rows(spark, data_dir)
    chosen = list(dict.fromkeys(settings))
    models = m.fit_salary_models(rows, [m.ForestParams(num_trees=trees, max_depth=depth) for trees, depth in chosen])
    scores = [m.evaluate(model.predict(rows)).first() for model in models]
    order = [(s["r2_test"] is None, -(s["r2_test"] or 0), setting) for s, setting in zip(scores, chosen)]
    best = order.index(min(order))
    place = place_for(spark, path, "forest-settings")
    m.save_model(spark, models[best], place)
    log.info("best of %d settings: %d trees of depth %d, saved at %s", len(chosen), *chosen[best], place)
    found = [(*setting, *s, i == best) for i, (setting, s) in enumerate(zip(chosen, scores))]
    return spark.createDataFrame(found, "n_trees int, max_depth int, n_train bigint, n_test bigint, r2_train double, r2_test double, mae_test double, best boolean")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows the salary model learns from."""
    return training_rows(spark, data_dir)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's ordered feature names."""
    features = m.fit_features(training_rows(spark, data_dir))
    return m.one_hot_features(spark, m.feature_names_of(features))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row as its feature vector and target."""
    rows = stored_training_rows(spark, data_dir)
    return m.feature_matrix(m.encode(m.fit_features(rows), rows))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded exact 80/20 split of the training rows."""
    return m.exact_split(stored_training_rows(spark, data_dir), "row_no").select("row_no", "split")


def fit_salary_forest(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None) -> DataFrame:
    """The fitted forest's predictions for every training row, with its split side."""
    model, rows = trained_model(spark, data_dir, params)
    return model.predict(rows).select("row_no", "split", F.col(m.LABEL).alias("label"), "prediction")


def evaluate_model(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None) -> DataFrame:
    """R² on both sides of the split and MAE on the test rows."""
    model, rows = trained_model(spark, data_dir, params)
    return m.evaluate(model.predict(rows))


def feature_importance(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None) -> DataFrame:
    """The ten most important features of the fitted forest."""
    model, _ = trained_model(spark, data_dir, params)
    return m.feature_importance(spark, model)


def model_skill_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skills a trained model knows, as offered to users."""
    return m.model_skill_options(one_hot_features(spark, data_dir))


def encode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate profiles as feature vectors, with unseen city and degree flags."""
    features = m.fit_features(training_rows(spark, data_dir))
    encoded = m.encode_profiles(features, read_table(spark, data_dir, "candidate_profiles"))
    vec = F.when(F.col("exp_years").isNotNull(), m.vector_to_array("features"))
    return encoded.select("profile_id", vec.alias("features"), "unseen_city", "unseen_degree")


def train_and_save(spark: SparkSession, data_dir: str, path: str, params: m.ForestParams | None = None, clean: DataFrame | None = None) -> dict:
    """Train, log scores and importances, save the model at ``path``; returns the scores."""
    model, rows = trained_model(spark, data_dir, params, clean)
    scores = m.evaluate(model.predict(rows)).first()
    log.info("model scores: %s", scores.asDict())
    for r in m.feature_importance(spark, model).collect():
        log.info("importance %d %s %.4f", r["rank"], r["feature"], r["importance"])
    m.save_model(spark, model, path)
    return scores


def train_salary_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: m.ForestParams | None = None) -> DataFrame:
    """Train, report scores and importances, and save the model with its feature names."""
    path = out_dir or f"{work_dir(spark, 'model')}/salary_model"
    scores = train_and_save(spark, data_dir, path, params)
    return spark.createDataFrame([scores]).withColumn("model_path", F.lit(path))


def saved_model(spark: SparkSession, data_dir: str, path: str | None = None, params: m.ForestParams | None = None) -> m.SalaryModel:
    """The model saved at ``path``; without a path, one is trained and saved first."""
    if path is None:
        path = f"{work_dir(spark, 'model')}/salary_model"
        m.save_model(spark, trained_model(spark, data_dir, params)[0], path)
    return m.load_model(spark, path)


def model_roundtrip(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None) -> DataFrame:
    """Save the model, load it in a new session, and score profiles with both copies."""
    path = f"{work_dir(spark, 'model-roundtrip')}/salary_model"
    model, _ = trained_model(spark, data_dir, params)
    m.save_model(spark, model, path)
    m.save_model(spark, model, path, replace=True)  # saving again replaces the model this run saved
    fresh = spark.newSession()
    loaded = m.load_model(fresh, path)
    if loaded.feature_names != model.feature_names:
        raise AssertionError("loaded feature names differ from the saved ones")
    profiles = read_table(spark, data_dir, "candidate_profiles").where(F.col("exp_years").isNotNull())
    before = model.predict(m.profile_rows(profiles)).withColumnRenamed("prediction", "pred_before")
    after = loaded.predict(before.drop("unseen_city", "unseen_degree")).withColumnRenamed("prediction", "pred_after")
    return after.select("profile_id", "pred_before", "pred_after")


def score_candidate_profiles(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None, model_path: str | None = None) -> DataFrame:
    """Score every candidate profile with the model saved at ``model_path``, or a new one."""
    loaded = saved_model(spark, data_dir, model_path, params)
    profiles = read_table(spark, data_dir, "candidate_profiles")
    unseen = m.encode_profiles(loaded.features, profiles).agg(F.count_if("unseen_city").alias("c"), F.count_if("unseen_degree").alias("d")).first()
    if unseen["c"] or unseen["d"]:
        log.warning("%d profiles name an unseen city, %d an unseen degree", unseen["c"], unseen["d"])
    return m.score_profiles(loaded, profiles)


def next_skill_value(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None, model_path: str | None = None) -> DataFrame:
    """What each skill a candidate lacks would add to their predicted pay."""
    return m.next_skill_value(saved_model(spark, data_dir, model_path, params), read_table(spark, data_dir, "candidate_profiles"))


def estimate_hidden_salaries(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None, model_path: str | None = None) -> DataFrame:
    """Estimated pay of postings that state no readable salary, by the model saved at
    ``model_path``, or a new one."""
    return m.estimate_salaries(saved_model(spark, data_dir, model_path, params), read_table(spark, data_dir, "postings_raw"))


def marginal_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each degree, city, skill and year of experience adds to pay, all else equal."""
    return pay_effects(stored_training_rows(spark, data_dir))


def backtest_salary_model(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None, min_rows: int = 10) -> DataFrame:
    """How well each month's pay is predicted from the postings of earlier months, from
    ``min_rows`` of them on. One forest is fitted for each month."""
    clean = dated_clean_postings(spark, data_dir).withColumnRenamed("seq", "row_no")
    month = F.trunc(F.to_date(F.date_format("captured_at", "yyyy-MM-dd")), "month")
    rows = stored_rows(m.training_set(clean.withColumn("month", month), ("row_no", "month")), "backtest")
    found, before = [], 0
    for r in rows.groupBy("month").count().orderBy("month").collect():
        if before >= min_rows:
            found.append((r["month"], before, r["count"], *m.month_errors(rows, r["month"], params)))
        before += r["count"]
    return spark.createDataFrame(found, "month date, n_train bigint, n_test bigint, mae double, mae_mean double")


def model_error_by_city(spark: SparkSession, data_dir: str, params: m.ForestParams | None = None) -> DataFrame:
    """Where the salary model is weakest: test-set error per city."""
    model, rows = trained_model(spark, data_dir, params)
    return m.error_by_city(model.predict(rows))

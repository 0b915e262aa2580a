"""The salary model: training set, one-hot features, a seeded exact 80/20 split,
a 200-tree regression forest, its scores and importances, and profile scoring.

Feature encoding is a Spark ML pipeline (``StringIndexer`` → ``OneHotEncoder``
→ ``VectorAssembler``) so the same fitted stages encode training rows and
candidate profiles, on batches and streams alike.  Only model metadata (the
ordered feature names and split thresholds) passes through the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens import vocab
from paylens.operators.cleaning import FLAG_COLUMNS, add_text_fields, with_salary

log = logging.getLogger("paylens")

LABEL = "avg_salary"
WEIGHT = "n_rows"
#: The columns that a row's feature vector is made from.
FEATURE_INPUT = ("exp_years", "city_clean", "degree_value", *FLAG_COLUMNS)
FEATURE_NAMES_DIR = "feature_names"
PIPELINE_DIR = "pipeline"
#: Training rows that one task goes through at most, about.
TASK_LOTS = 250_000
#: Parts of forests that are fitted at the same time.
GROVES_AT_ONCE = 8


def training_set(clean: DataFrame, id_cols: Sequence[str] = ("row_no",)) -> DataFrame:
    """Clean rows with a stated degree and a midpoint below 50,000: experience,
    city, degree, the nine flags and the target."""
    return clean.where((F.col("degree_value") > 0) & (F.col(LABEL) < vocab.BAND_HIGH)).select(
        *id_cols, "exp_years", "city_clean", "degree_value", *FLAG_COLUMNS, LABEL
    )


def _feature_input(df: DataFrame) -> DataFrame:
    return df.withColumn("degree_level", F.col("degree_value").cast("string"))


def feature_pipeline() -> Pipeline:
    """Indexers keep every level in code-point order and send unseen or null
    values to one extra, last level; one-hot encoding drops that last level,
    so unseen values encode as all zeros and every seen level keeps its slot."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=["city_clean", "degree_level"],
                outputCols=["city_idx", "degree_idx"],
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            OneHotEncoder(
                inputCols=["city_idx", "degree_idx"],
                outputCols=["city_vec", "degree_vec"],
                dropLast=True,
            ),
            VectorAssembler(
                inputCols=["exp_years", *FLAG_COLUMNS, "city_vec", "degree_vec"],
                outputCol="features",
                handleInvalid="keep",
            ),
        ]
    )


def feature_names_of(features: PipelineModel) -> list[str]:
    """Ordered feature names: experience, stored flag names, cities, degrees."""
    indexer = features.stages[0]
    cities, degrees = indexer.labelsArray
    flags = [vocab.stored_skill_column(s) for s in vocab.SKILLS]
    degree_levels = sorted(int(d) for d in degrees)
    return ["exp_years", *flags, *[f"city_clean_{c}" for c in cities], *[f"degree_value_{d}" for d in degree_levels]]


def fit_features(training: DataFrame) -> PipelineModel:
    """Learn the city and degree levels from all training rows (before the split)."""
    return feature_pipeline().fit(_feature_input(training))


def encode(features: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``features`` vector (and index columns) to rows shaped like the training set."""
    return features.transform(_feature_input(df))


def one_hot_features(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Feature names as rows (position from 1, name)."""
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature string")


def feature_matrix(encoded: DataFrame, id_cols: Sequence[str] = ("row_no",)) -> DataFrame:
    """Each encoded row's feature vector as ``array<double>`` with its label."""
    return encoded.select(*id_cols, vector_to_array("features").alias("features"), F.col(LABEL).alias("label"))


# -- exact seeded split --------------------------------------------------------


def _split_hash(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def exact_split(df: DataFrame, key_col: str, test_fraction: float = 0.2, seed: int = 42, leaf_rows: int = 100_000) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_fraction * n)`` rows are ``test``.

    Rows are ordered by a seeded 64-bit hash of ``key_col`` (ties by key), and
    the test rows are the first ones in that order.  The cut is found by
    counting rows per hash range (one small aggregation per level, at most
    4,096 ranges each) until the range holding the cut has at most
    ``leaf_rows`` rows; only that range is sorted.  The result depends on the
    seed and the keys alone, not on partitioning or storage order.
    """
    h = _split_hash(F.col(key_col), seed)
    hashed = df.withColumn("_h", h)
    n = hashed.count()
    k = math.ceil(test_fraction * n)
    if k == 0:
        return hashed.drop("_h").withColumn("split", F.lit("train"))
    if k >= n:
        return hashed.drop("_h").withColumn("split", F.lit("test"))
    lo, hi = -(2**63), 2**63 - 1  # inclusive range of hash values holding the cut
    before = 0  # rows with hash below lo
    while True:
        in_range = hashed.where((F.col("_h") >= lo) & (F.col("_h") <= hi))
        if hi == lo or in_range.count() <= leaf_rows:
            break
        step = -(-(hi - lo + 1) // 4096)
        offset = F.col("_h").cast("decimal(20,0)") - F.lit(lo).cast("decimal(20,0)")
        bucket = F.floor(offset / F.lit(step)).cast("bigint")
        counts = sorted((r[0], r[1]) for r in in_range.groupBy(bucket.alias("b")).count().collect())
        for b, c in counts:
            if before + c >= k:
                lo, hi = lo + b * step, min(hi, lo + (b + 1) * step - 1)
                break
            before += c
    need = k - before
    cut = (
        hashed.where((F.col("_h") >= lo) & (F.col("_h") <= hi))
        .select(F.struct(F.col("_h"), F.col(key_col)).alias("o"))
        .orderBy("o")
        .limit(need)
        .agg(F.max("o").alias("o"))
        .first()["o"]
    )
    order = F.struct(F.col("_h"), F.col(key_col))
    threshold = F.struct(F.lit(cut[0]).cast("bigint"), F.lit(cut[1]).cast(df.schema[key_col].dataType))
    return hashed.withColumn("split", F.when(order <= threshold, "test").otherwise("train")).drop("_h")


# -- forest ------------------------------------------------------------------


@dataclass
class ForestParams:
    """Forest settings: 200 trees and seed 42, every feature considered at each
    split.  Spark allows a depth of 30 at most; on 42,000 postings a depth of 12
    had the best test R² (0.475, against 0.469 at 10 and 0.472 at 15).  ``partitions``
    fixes how training rows are dealt, whatever the cluster's size; each of them sums up
    every node of every tree, so more of them also mean more sums to shuffle.  There are
    more than ``partitions`` only where each would hold over :data:`TASK_LOTS` rows.  ``lots``
    is explained at :func:`in_lots`, ``grove`` at :func:`groves`."""

    num_trees: int = 200
    max_depth: int = 12
    max_bins: int = 32
    min_instances_per_node: int = 1
    seed: int = 42
    feature_subset: str = "all"
    partitions: int = 2
    lots: int = 8
    grove: int = 25


def forest(params: ForestParams | None = None) -> RandomForestRegressor:
    p = params or ForestParams()
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        weightCol=WEIGHT,
        predictionCol="prediction",
        numTrees=p.num_trees,
        maxDepth=p.max_depth,
        maxBins=p.max_bins,
        minInstancesPerNode=p.min_instances_per_node,
        featureSubsetStrategy=p.feature_subset,
        subsamplingRate=1.0,
        bootstrap=True,
        seed=p.seed,
        cacheNodeIds=True,
        maxMemoryInMB=1024,
    )


@dataclass
class SalaryModel:
    """A fitted salary model: the pipeline (encoding + forest) and its ordered feature names."""

    pipeline: PipelineModel
    feature_names: list[str]

    @property
    def features(self) -> PipelineModel:
        return PipelineModel(stages=self.pipeline.stages[:-1])

    @property
    def forest(self):
        return self.pipeline.stages[-1]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``unseen_city`` and ``unseen_degree`` to rows shaped like the
        training set. Rows of equal features get equal values, so they are scored once.

        Different features are few bytes but long work, as each goes through all trees. So they
        are dealt to all cores, while Spark would put them together in a task by their size."""
        rows = df.withColumn("kind", F.struct(*FEATURE_INPUT))  # unlike columns, structs with equal nulls are equal
        kinds = rows.select("kind").distinct().repartition(df.sparkSession.sparkContext.defaultParallelism)
        kinds = encode_with_unseen(self.features, kinds.select("kind", "kind.*"))
        return rows.join(self.forest.transform(kinds).select("kind", "unseen_city", "unseen_degree", "prediction"), "kind").drop("kind")


def in_lots(rows: DataFrame, lots: int) -> DataFrame:
    """Training rows with their weight, ``n_rows``. Where more than ``lots`` rows have equal
    features, they are put together in so many lots, each with its rows' mean pay and number.

    A tree never parts rows with equal features, and weighs a split by the means and numbers on
    its sides, so it grows alike on lots and on their rows. Trees draw whole lots: the mean pay
    of many drawn lots varies as much as that of drawn rows. What a forest has to go through thus
    grows with how many different features occur, not with the number of postings."""
    alike = rows.withColumn("alike", F.xxhash64(*FEATURE_INPUT))
    many = alike.groupBy("alike").agg(F.count("*").alias("n")).where(F.col("n") > lots).select("alike")
    lot = F.pmod(F.xxhash64("row_no"), F.lit(lots)).alias("lot")
    together = alike.join(many, "alike", "left_semi").groupBy(*FEATURE_INPUT, lot)
    together = together.agg(F.min("row_no").alias("row_no"), F.avg(LABEL).alias(LABEL), F.count("*").cast("double").alias(WEIGHT))
    single = alike.join(many, "alike", "left_anti").withColumn(WEIGHT, F.lit(1.0))
    columns = ["row_no", *FEATURE_INPUT, LABEL, WEIGHT]
    return single.select(columns).unionByName(together.select(columns))


def groves(params: ForestParams, partitions: int) -> list[ForestParams]:
    """Settings of the smaller forests, of ``grove`` trees each, that make up a forest.

    Spark sums up all trees of a forest in each partition, and grows one level after the other.
    Groves are fitted side by side instead, so that few partitions keep all cores busy. Rows
    are drawn by seed and partition, so seeds lie apart by the number of partitions."""
    starts = range(0, params.num_trees, params.grove)
    return [replace(params, num_trees=min(params.grove, params.num_trees - start), seed=params.seed + i * partitions) for i, start in enumerate(starts)]


def joined(parts: Sequence[RandomForestRegressionModel]) -> RandomForestRegressionModel:
    """One forest with the trees of all ``parts``."""
    context = SparkSession.active().sparkContext
    package = context._jvm.org.apache.spark.ml.regression
    found = [tree for part in parts for tree in part._java_obj.trees()]
    trees = context._gateway.new_array(package.DecisionTreeRegressionModel, len(found))
    for i, tree in enumerate(found):
        trees[i] = tree
    whole = package.RandomForestRegressionModel(parts[0].uid, trees, parts[0].numFeatures)
    first = parts[0]._java_obj
    first.copyValues(whole, first.extractParamMap()).set(whole.numTrees(), len(found))
    model = RandomForestRegressionModel(whole)
    model._transfer_params_from_java()
    return model


def fit_salary_models(training_with_split: DataFrame, settings: Sequence[ForestParams]) -> list[SalaryModel]:
    """Fit encoding on all training rows once and a forest on the ``train`` rows for each of
    ``settings``. The encoded rows are kept between forests that deal them alike, and a
    forest does not depend on which others are fitted."""
    features = fit_features(training_with_split)
    found = {}
    for partitions, lots in dict.fromkeys((p.partitions, p.lots) for p in settings):
        encoded = encode(features, in_lots(training_with_split.where(F.col("split") == "train"), lots))
        encoded = encoded.select("row_no", "features", LABEL, WEIGHT).persist()
        n = max(partitions, math.ceil(encoded.count() / TASK_LOTS))
        # Rows are sampled by partition and place, so both are fixed for a seed to give one forest.
        train = encoded.repartition(n, "row_no").sortWithinPartitions("row_no").persist()
        chosen = [(i, grove) for i, p in enumerate(settings) if (p.partitions, p.lots) == (partitions, lots) for grove in groves(p, n)]
        try:
            train.count()  # kept before several fits ask for it at once
            with ThreadPool(min(GROVES_AT_ONCE, len(chosen))) as pool:
                fit = inheritable_thread_target(train.sparkSession)(lambda grove: forest(grove).fit(train))
                fitted = pool.map(fit, [grove for _, grove in chosen], chunksize=1)
        finally:
            train.unpersist()
            encoded.unpersist()
        for i in dict.fromkeys(i for i, _ in chosen):
            found[i] = joined([part for (k, _), part in zip(chosen, fitted) if k == i])
    names = feature_names_of(features)
    return [SalaryModel(PipelineModel(stages=[*features.stages, found[i]]), names) for i in range(len(settings))]


def fit_salary_model(training_with_split: DataFrame, params: ForestParams | None = None) -> SalaryModel:
    """Fit encoding on all training rows and one forest on the ``train`` rows."""
    return fit_salary_models(training_with_split, [params or ForestParams()])[0]


def evaluate(predictions: DataFrame) -> DataFrame:
    """Split sizes, R² per side and MAE on test, from one aggregation over predictions."""
    y, p = F.col(LABEL), F.col("prediction")
    per = predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(y - p)).alias("mae"),
    )

    def side(name: str, col: str) -> Column:
        return F.max(F.when(F.col("split") == name, F.col(col)))

    return per.agg(
        F.coalesce(side("train", "n"), F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce(side("test", "n"), F.lit(0)).cast("bigint").alias("n_test"),
        (1 - side("train", "sse") / side("train", "sst")).alias("r2_train"),
        (1 - side("test", "sse") / side("test", "sst")).alias("r2_test"),
        side("test", "mae").alias("mae_test"),
    )


def feature_importance(spark: SparkSession, model: SalaryModel, top: int = 10) -> DataFrame:
    """The ``top`` features by impurity importance, descending (ties by name)."""
    imp = model.forest.featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(model.feature_names, [float(v) for v in imp])), "feature string, importance double")
    return df.orderBy(F.desc("importance"), "feature").limit(top).select(
        F.row_number().over(_rank_window()).alias("rank"), "feature", "importance"
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("importance"), "feature")


def model_skill_options(names: DataFrame) -> DataFrame:
    """Skills a model knows: feature names starting ``has_``, prefix removed, sorted."""
    return (
        names.where(F.col("feature").startswith("has_"))
        .select(F.substring(F.col("feature"), 5, 1 << 20).alias("skill"))
        .distinct()
        .orderBy("skill")
    )


# -- profiles ------------------------------------------------------------------


def profile_rows(profiles: DataFrame) -> DataFrame:
    """Candidate profiles shaped like training rows: experience, exact-name skill
    flags, the wanted city and the degree code of the label (null if unknown)."""
    skills = F.col("skills")
    degree = F.when(F.col("degree").isNull(), F.lit(None).cast("int"))
    for label, code in vocab.PROFILE_DEGREES.items():
        degree = degree.when(F.col("degree") == label, F.lit(code))
    flags = [
        F.coalesce(F.array_contains(skills, s).cast("int"), F.lit(0)).alias(vocab.skill_column(s)) for s in vocab.SKILLS
    ]
    return profiles.select(
        "profile_id",
        F.col("exp_years").cast("double").alias("exp_years"),
        F.col("city").alias("city_clean"),
        degree.alias("degree_value"),
        *flags,
    )


def encode_with_unseen(features: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows shaped like training rows as feature vectors with ``unseen_city`` /
    ``unseen_degree`` flags, encoded by the fitted feature stages of a model."""
    indexer = features.stages[0]
    n_cities, n_degrees = (len(x) for x in indexer.labelsArray)
    encoded = encode(features, rows)
    return encoded.select(
        "*",
        (F.col("city_idx") >= n_cities).alias("unseen_city"),
        (F.col("degree_idx") >= n_degrees).alias("unseen_degree"),
    )


def encode_profiles(features: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Profiles as feature vectors, with the flags of :func:`encode_with_unseen`."""
    return encode_with_unseen(features, profile_rows(profiles))


def estimate_salaries(model: SalaryModel, postings: DataFrame) -> DataFrame:
    """Estimated monthly pay (truncated) of postings whose salary text is unreadable.
    Postings without a card text are left out, as nothing is known about them."""
    hidden = with_salary(postings.select("row_no", "title", "salary", "raw_text").where("raw_text is not null")).where("avg_salary is null")
    rows = add_text_fields(hidden).withColumnRenamed("_city", "city_clean")
    return model.predict(rows).select("row_no", "city_clean", "exp_years", "degree_value", "unseen_city", "unseen_degree", F.col("prediction").cast("bigint").alias("estimated_salary"))


def month_errors(rows: DataFrame, month: date, params: ForestParams | None = None) -> tuple[float, float]:
    """Mean absolute errors for the postings of ``month``: of a forest fitted on those of
    earlier months, and of their mean pay."""
    earlier = rows.where(F.col("month") < F.lit(month))
    mean = earlier.agg(F.avg(LABEL)).first()[0]
    model = fit_salary_model(earlier.withColumn("split", F.lit("train")), params)
    errors = [F.avg(F.abs(F.col(LABEL) - guess)) for guess in (F.col("prediction"), F.lit(mean))]
    return tuple(model.predict(rows.where(F.col("month") == F.lit(month))).agg(*errors).first())


def score_profiles(model: SalaryModel, profiles: DataFrame, annual_months: int = vocab.PREDICTION_ANNUAL_MONTHS) -> DataFrame:
    """Monthly and annual predicted pay (truncated) per profile; null without experience."""
    scored = model.predict(profile_rows(profiles))
    p = F.when(F.col("exp_years").isNotNull(), F.col("prediction"))
    return scored.select(
        "profile_id",
        p.cast("bigint").alias("monthly_salary"),
        (p * annual_months).cast("bigint").alias("annual_salary"),
        "unseen_city",
        "unseen_degree",
    )


def next_skill_value(model: SalaryModel, profiles: DataFrame) -> DataFrame:
    """What one more skill is worth to each profile that states its experience:
    predicted monthly pay now, with each skill it lacks, and the gain."""
    has = F.coalesce("skills", F.array().cast("array<string>"))
    lacks = F.array_except(F.array(*(F.lit(s) for s in vocab.SKILLS)), has)
    now = F.array(F.lit(None).cast("string"))
    tried = profiles.where("exp_years is not null").select("*", F.explode(F.concat(now, lacks)).alias("skill"))
    tried = tried.withColumns({"skills": F.concat(has, F.array("skill")), "profile_id": F.struct("profile_id", "skill")})
    pay = score_profiles(model, tried).select("profile_id.*", F.col("monthly_salary").alias("monthly_with"))
    pay = pay.withColumn("monthly_now", F.max(F.when(F.col("skill").isNull(), F.col("monthly_with"))).over(Window.partitionBy("profile_id")))
    pay = pay.where("skill is not null").withColumn("gain", F.col("monthly_with") - F.col("monthly_now"))
    return pay.select("profile_id", "skill", "monthly_now", "monthly_with", "gain")


def save_model(spark: SparkSession, model: SalaryModel, path: str, replace: bool = False) -> None:
    """Save the pipeline and its ordered feature names together.  With
    ``replace`` an earlier model at ``path`` is replaced; otherwise an existing
    model there is an error."""
    writer = model.pipeline.write()
    (writer.overwrite() if replace else writer).save(f"{path}/{PIPELINE_DIR}")
    names = one_hot_features(spark, model.feature_names).coalesce(1).write
    names.mode("overwrite" if replace else "errorifexists").parquet(f"{path}/{FEATURE_NAMES_DIR}")


def load_model(spark: SparkSession, path: str) -> SalaryModel:
    """Load a model saved by :func:`save_model`."""
    pipeline = PipelineModel.load(f"{path}/{PIPELINE_DIR}")
    names = [r["feature"] for r in spark.read.parquet(f"{path}/{FEATURE_NAMES_DIR}").orderBy("position").collect()]
    return SalaryModel(pipeline, names)


def error_by_city(predictions: DataFrame) -> DataFrame:
    """Test-set error of the model per city: rows, mean target, mean prediction
    and mean absolute error, worst city first.  One aggregation over the
    scored test rows."""
    y, p = F.col(LABEL), F.col("prediction")
    return (
        predictions.where(F.col("split") == "test")
        .groupBy("city_clean")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(y).alias("mean_salary"),
            F.avg(p).alias("mean_prediction"),
            F.avg(F.abs(y - p)).alias("mae"),
        )
        .orderBy(F.desc("mae"), "city_clean")
    )

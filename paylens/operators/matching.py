"""The postings that suit each candidate best.

A posting suits a profile when it is in the wanted city and asks for no more experience
and no higher degree than the candidate has. Suitable postings rank by shared skills,
then by pay. Two postings with the same city, experience, degree and skills rank alike
for everybody but for their pay, so only the ``k`` best paid of each such group can ever
be among somebody's ``k`` best. Profiles therefore meet a table whose size depends on how
many different demands there are, not on how many postings, and equal profiles meet it once.

A candidate need not meet all of these either. Where a posting shares just the skills P with
somebody, and ``k`` better paid ones have all of P too, it is not among their ``k`` best. So for
each part P of a candidate's skills, only the ``k`` best paid postings that have P are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens import vocab
from paylens.operators.cleaning import FLAG_COLUMNS


def _bits(flags: list[Column]) -> Column:
    """One integer with a bit for each flag that is set."""
    bits = F.lit(0)
    for i, flag in enumerate(flags):
        bits = bits + F.when(flag, 1 << i).otherwise(0)
    return bits


def _best(postings: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` best paid postings of each group. Each task first cuts its own rows to
    ``k`` per group, so a group that holds most postings shuffles few of them."""
    order = Window.partitionBy(*group).orderBy(F.desc("avg_salary"), "row_no")
    return postings.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def distinct_postings(clean: DataFrame) -> DataFrame:
    """The first clean row (by ``row_no``) of each exact card text; rows without a text are left out."""
    fields = F.struct("row_no", "title", "city_clean", "exp_years", "degree_value", "avg_salary", _bits([F.col(c) == 1 for c in FLAG_COLUMNS]).alias("skills"))
    return clean.where("raw_text is not null").groupBy(F.sha2("raw_text", 256).alias("text")).agg(F.min(fields).alias("first")).select("first.*")


def profile_needs(profiles: DataFrame) -> DataFrame:
    """``profile_id`` with the wanted city, experience, degree code and skills (as bits) of
    each profile that states a city and its experience."""
    degree = F.coalesce(*(F.when(F.col("degree") == label, code) for label, code in vocab.PROFILE_DEGREES.items()), F.lit(0))
    named = _bits([F.coalesce(F.array_contains("skills", s), F.lit(False)) for s in vocab.SKILLS])
    found = profiles.select("profile_id", F.col("city").alias("city_clean"), F.col("exp_years").alias("most_exp"), degree.alias("most_degree"), named.alias("has"))
    return found.where("city_clean is not null and most_exp is not null")


def skill_parts(spark: SparkSession) -> DataFrame:
    """Each set of listed skills (``skills``) with each set that is a part of it (``part``), as bits."""
    sets = spark.range(1 << len(FLAG_COLUMNS)).select(F.col("id").cast("int").alias("skills"))
    return sets.crossJoin(sets.withColumnRenamed("skills", "part")).where(F.col("skills").bitwiseAND(F.col("part")) == F.col("part"))


def at_asked_experience(needs: DataFrame, demands: DataFrame) -> DataFrame:
    """``needs`` with the experience lowered to the most that a posting in the wanted city asks
    for and the candidate has. The same postings suit, and candidates between two such values
    become alike. Those with less experience than any posting asks for are left out."""
    asked = demands.groupBy("city_clean").agg(F.collect_set("exp_years").alias("asked"))
    reached = F.array_max(F.filter("asked", lambda years: years <= F.col("most_exp")))
    return needs.join(asked, "city_clean").withColumn("most_exp", reached).drop("asked").where("most_exp is not null")


def match_profiles(profiles: DataFrame, clean: DataFrame, k: int = 10) -> DataFrame:
    """Each profile's ``k`` best suitable postings, best first: by shared skills, then pay, then
    ``row_no``. Profiles with fewer suitable postings get fewer rows."""
    demands = _best(distinct_postings(clean), ["city_clean", "exp_years", "degree_value", "skills"], k)
    needs = at_asked_experience(profile_needs(profiles), demands)
    parts = F.broadcast(skill_parts(clean.sparkSession))

    # The k best paid postings with each part of the skills, and perhaps more skills.
    holding = _best(demands.join(parts, "skills"), ["city_clean", "exp_years", "degree_value", "part"], k)
    degrees = F.explode(F.sequence("degree_value", F.lit(max(vocab.PROFILE_DEGREES.values())))).alias("most_degree")
    within = _best(holding.select("*", degrees), ["city_clean", "exp_years", "most_degree", "part"], k)
    limit = ["city_clean", "most_degree", "most_exp"]
    reach = within.join(needs.select(*limit).distinct(), ["city_clean", "most_degree"]).where("exp_years <= most_exp")
    offer = F.struct((-F.col("avg_salary")).alias("less_paid"), "row_no", "title", "skills")
    offers = _best(reach, [*limit, "part"], k).groupBy(*limit, "part").agg(F.collect_list(offer).alias("offers"))

    def ranked(offer: Column) -> Column:
        return F.struct((-F.bit_count("part")).alias("less_shared"), *(offer[c].alias(c) for c in ("less_paid", "row_no", "title")))

    # Each posting counts where the part is all that it shares with the candidate.
    kinds = needs.drop("profile_id").distinct().join(parts.withColumnRenamed("skills", "has"), "has").join(offers, [*limit, "part"])
    shared = F.transform(F.filter("offers", lambda o: o["skills"].bitwiseAND(F.col("has")) == F.col("part")), ranked)
    kinds = kinds.groupBy(*limit, "has").agg(F.slice(F.array_sort(F.flatten(F.collect_list(shared))), 1, k).alias("best"))
    matched = needs.join(kinds, [*limit, "has"]).select("profile_id", F.posexplode("best").alias("place", "posting"))
    return matched.select(
        "profile_id",
        (F.col("place") + 1).alias("rank"),
        "posting.row_no",
        "posting.title",
        (-F.col("posting.less_shared")).cast("int").alias("shared_skills"),
        (-F.col("posting.less_paid")).alias("avg_salary"),
    )

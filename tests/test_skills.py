"""Matching of profiles and mining of skill words, against plain loops."""

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paylens import vocab
from paylens.operators import cleaning, matching
from paylens.plans import postings, skills

FLAGS = dict(zip(vocab.SKILLS, cleaning.FLAG_COLUMNS))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def plain_matches(profiles, clean, k):
    first = {}
    for r in sorted(clean, key=lambda r: r.row_no):
        if r.raw_text is not None:
            first.setdefault(r.raw_text, r)
    found = set()
    for p in profiles:
        if p.city is None or p.exp_years is None:
            continue
        degree = vocab.PROFILE_DEGREES.get(p.degree, 0)
        own = [r for r in first.values() if r.city_clean == p.city and r.exp_years <= p.exp_years and r.degree_value <= degree]
        shared = {r.row_no: sum(r[c] == 1 and s in (p.skills or []) for s, c in FLAGS.items()) for r in own}
        own.sort(key=lambda r: (-shared[r.row_no], -r.avg_salary, r.row_no))
        found |= {(p.profile_id, i, r.row_no, r.title, shared[r.row_no], r.avg_salary) for i, r in enumerate(own[:k], 1)}
    return found


def test_profiles_meet_their_best_postings(spark, folder):
    clean = postings.clean_table(spark, folder).collect()
    profiles = spark.read.parquet(f"{folder}/candidate_profiles.parquet").collect()
    want = plain_matches(profiles, clean, 10)
    got = [tuple(r) for r in skills.match_profiles_to_postings(spark, folder).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_equal_pay_and_more_postings_than_k(spark):
    columns = ["row_no", "title", "raw_text", "city_clean", "exp_years", "degree_value", "avg_salary", *FLAGS.values()]
    rows = [(i, f"t{i}", f"text {i // 2}", "南京", float(i % 4), i % 5, 5000.0 + i % 3, *(int(i % (n + 2) == 0) for n in range(9))) for i in range(400)]
    clean = spark.createDataFrame(rows, ", ".join(f"`{c}` {'string' if c in ('title', 'raw_text', 'city_clean') else 'double' if c in ('exp_years', 'avg_salary') else 'int'}" for c in columns))
    people = [(i, "南京" if i % 9 else None, (None, "大专", "本科", "硕士", "博士", "MBA")[i % 6], i % 5 / 1.0, ["SQL", "SQL", "python", *vocab.SKILLS[: i % 9]] if i % 4 else None) for i in range(60)]
    profiles = spark.createDataFrame(people, "profile_id long, city string, degree string, exp_years double, skills array<string>")
    for k in (1, 3):
        got = matching.match_profiles(profiles, clean, k).collect()
        assert {tuple(r) for r in got} == plain_matches(profiles.collect(), clean.collect(), k)


def test_large_groups_are_cut_before_the_shuffle(spark, small_dir):
    plan = matching._best(matching.distinct_postings(postings.clean_table(spark, small_dir)), ["city_clean", "skills"], 10)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit.*Partial", text)


def test_new_skill_words(spark, folder):
    rows = postings.clean_table(spark, folder).select("raw_text", "avg_salary").collect()
    pay = defaultdict(list)
    for text, salary in rows:
        for word in {w.lower() for w in re.findall("[A-Za-z+#]+", text or "") if re.match("[A-Za-z].", w)}:
            if not re.search("python|sql|excel|tableau|powerbi|spark|hadoop|java", word) and word not in ("machine", "learning"):
                pay[word].append(salary)
    total, found = sum(r.avg_salary for r in rows), {r.word: r for r in skills.new_skill_words(spark, folder).collect()}
    assert found and found.keys() == pay.keys()
    for word, own in pay.items():
        r, others = found[word], len(rows) - len(own)
        assert r.n_postings == len(own) and r.mean_salary == pytest.approx(sum(own) / len(own))
        assert r.premium == (pytest.approx(r.mean_salary - (total - sum(own)) / others) if others else None)


def test_a_word_that_all_postings_have_has_no_premium(spark):
    from paylens.operators import skill_words as sw

    clean = spark.createDataFrame([("ETL c++", 3000.0), ("etl", 5000.0)], "raw_text string, avg_salary double")
    got = {tuple(r) for r in sw.word_premiums(sw.word_totals(clean, sw.latin_words(F.col("raw_text")))).collect()}
    assert got == {("etl", 2, 4000.0, None), ("c++", 1, 3000.0, -2000.0)}
    assert sw.word_premiums(sw.word_totals(clean.limit(0), sw.latin_words(F.col("raw_text")))).count() == 0


def test_candidates_meet_few_postings_for_each_part_of_their_skills(spark):
    """Made-up candidates: experience between two asked values counts as the lower one."""
    demands = spark.createDataFrame([("南京", 1.0), ("南京", 3.0), ("北京", 5.0)], "city_clean string, exp_years double")
    needs = spark.createDataFrame([(1, "南京", 3.0), (2, "南京", 4.5), (3, "南京", 2.9), (4, "南京", 0.5), (5, "火星", 9.0)], "profile_id long, city_clean string, most_exp double")
    got = matching.at_asked_experience(needs, demands).select("profile_id", "most_exp").collect()
    assert sorted(tuple(r) for r in got) == [(1, 3.0), (2, 3.0), (3, 1.0)]
    parts = matching.skill_parts(spark)
    assert parts.count() == 3**9 and sorted(r.part for r in parts.where("skills = 5").collect()) == [0, 1, 4, 5]

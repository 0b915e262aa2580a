"""Title terms, pay effects and month-by-month scores, against plain loops."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens import vocab
from paylens.operators.cleaning import FLAG_COLUMNS
from paylens.operators.model import ForestParams
from paylens.operators.pay_effects import pay_effects
from paylens.plans import cards, model, postings, skills


@pytest.mark.parametrize("name, least", [("sf0.001", 10), ("odd", 2)])
def test_title_terms(spark, data_root, name, least):
    rows, having = postings.clean_table(spark, f"{data_root}/{name}").collect(), defaultdict(set)
    for k, r in enumerate(rows):
        for run in re.findall("[一-鿿]+", r.title or ""):
            for i in range(len(run)):
                for j in range(i + 2, len(run) + 1):
                    having[run[i:j]].add(k)
    inside = defaultdict(int)
    for s, ks in having.items():
        for part in (s[1:], s[:-1]):
            inside[part] = max(inside[part], len(ks))
    want = {s: ks for s, ks in having.items() if len(ks) >= least and inside[s] < len(ks)}
    got = {r.term: r for r in skills.title_terms(spark, f"{data_root}/{name}", least).collect()}
    assert want and got.keys() == want.keys()
    for s, ks in want.items():
        mean, others = np.mean([rows[k].avg_salary for k in ks]), [r.avg_salary for k, r in enumerate(rows) if k not in ks]
        assert got[s].n_postings == len(ks) and math.isclose(got[s].mean_salary, mean)
        assert got[s].premium is None if not others else math.isclose(got[s].premium, mean - np.mean(others), abs_tol=1e-6)


def test_effects_equal_a_plain_fit(spark, small_dir):
    training = model.training_set(spark, small_dir)
    rows = training.collect()
    got = {(r.factor, r.item): r for r in pay_effects(training).collect()}
    cities = sorted({r.city_clean for r in rows}, key=lambda c: (-sum(r.city_clean == c for r in rows), c))
    degrees = sorted({r.degree_value for r in rows})
    keys = [("experience", "year"), *(("skill", s) for s in vocab.SKILLS), *(("city", c) for c in cities[1:]), *(("degree", vocab.DEGREE_LABELS[d]) for d in degrees[1:])]
    x = np.array([[1, r.exp_years, *(r[c] for c in FLAG_COLUMNS), *(r.city_clean == c for c in cities[1:]), *(r.degree_value == d for d in degrees[1:])] for r in rows], float)
    fit, rank = np.linalg.lstsq(x, np.array([r.avg_salary for r in rows]), rcond=None)[0], np.linalg.matrix_rank(x)
    for k, key in enumerate(keys, 1):
        if np.linalg.matrix_rank(np.delete(x, k, 1)) == rank:
            assert got[key].effect is None
        else:
            assert math.isclose(got[key].effect, fit[k], rel_tol=1e-6, abs_tol=1e-4)
        assert got[key].n == (len(rows) if k == 1 else x[:, k].sum())
    assert got["city", cities[0]].effect == got["degree", vocab.DEGREE_LABELS[degrees[0]]].effect == 0 and len(got) == len(keys) + 2
    fixed = {(r.factor, r.item): r.effect for r in pay_effects(training.withColumn(FLAG_COLUMNS[0], F.lit(1))).collect()}
    assert fixed["skill", vocab.SKILLS[0]] is None and {r.effect for r in pay_effects(training.where("1 = 0")).collect()} == {None}


def test_each_month_is_predicted_from_earlier_ones(spark, small_dir):
    got = model.backtest_salary_model(spark, small_dir, ForestParams(num_trees=3, max_depth=3)).collect()
    months = [r["month"] for r in got]
    assert months == sorted(set(months)) and all(a.n_train + a.n_test == b.n_train for a, b in zip(got, got[1:]))
    assert got[-1].n_train + got[-1].n_test == cards.cards_to_clean_table(spark, small_dir).where("degree_value > 0").count()
    assert all(r.mae >= 0 and r.mae_mean > 0 for r in got)

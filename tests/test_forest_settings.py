"""Choosing among forest settings."""

import pytest

from paylens.operators.model import FEATURE_NAMES_DIR, load_model
from paylens.plans import model
from paylens.sources.tables import newest_version


def test_scores_do_not_depend_on_the_other_settings(spark, small_dir, scratch):
    found = {(r.n_trees, r.max_depth): r for r in model.compare_forest_settings(spark, small_dir, [(4, 2), (8, 5), (4, 2), (4, 5)], scratch).collect()}
    assert len(found) == 3 and len({(r.n_train, r.n_test) for r in found.values()}) == 1
    best = [r for r in found.values() if r.best]
    assert len(best) == 1 and best[0].r2_test == max(r.r2_test for r in found.values()) > 0
    assert all(r.r2_train <= 1 and r.mae_test >= 0 for r in found.values())
    saved = load_model(spark, newest_version(spark, scratch, FEATURE_NAMES_DIR))
    assert (saved.forest.getNumTrees, saved.forest.getOrDefault("maxDepth")) == (best[0].n_trees, best[0].max_depth)
    alone = model.compare_forest_settings(spark, small_dir, [(8, 5)]).first()
    assert alone.best and alone[:-1] == found[8, 5][:-1]


def test_scores_follow_their_formulas(spark):
    from paylens.operators.model import evaluate

    rows = [("train", 10.0, 12.0), ("train", 20.0, 18.0), ("test", 1.0, 2.0), ("test", 3.0, 3.0), ("test", 8.0, 5.0)]
    got = evaluate(spark.createDataFrame(rows, "split string, avg_salary double, prediction double")).first()
    assert (got.n_train, got.n_test) == (2, 3)
    assert got.r2_train == pytest.approx(1 - 8 / 50) and got.r2_test == pytest.approx(1 - 10 / 26) and got.mae_test == pytest.approx(4 / 3)

"""Jobs that score profiles with a model saved earlier."""

from paylens.operators.model import ForestParams
from paylens.plans import model, postings


def test_a_saved_model_scores_profiles_and_skills(spark, small_dir, scratch, monkeypatch):
    path = f"{scratch}/model"
    model.train_salary_model(spark, small_dir, path, ForestParams(num_trees=5, max_depth=5))
    monkeypatch.setattr(model, "trained_model", None)  # nothing may be trained from here on
    now = {r[0]: r[1] for r in model.score_candidate_profiles(spark, small_dir, model_path=path).collect()}
    skills = {r["profile_id"]: r["skills"] or [] for r in spark.read.parquet(f"{small_dir}/candidate_profiles.parquet").collect()}
    estimates = model.estimate_hidden_salaries(spark, small_dir, model_path=path).collect()
    raw = {r.row_no: r for r in spark.read.parquet(f"{small_dir}/postings_raw.parquet").collect()}
    readable = {r.row_no for r in postings.parse_salary(spark, small_dir).where("avg_salary is not null").collect()}
    assert {r.row_no for r in estimates} == {i for i, r in raw.items() if r.raw_text is not None} - readable
    training = [r.avg_salary for r in model.training_set(spark, small_dir).collect()]
    assert all(int(min(training)) <= r.estimated_salary <= max(training) and (r.unseen_degree or r.degree_value > 0) for r in estimates)
    values = model.next_skill_value(spark, small_dir, model_path=path).collect()
    assert values and all(r["monthly_now"] == now[r["profile_id"]] for r in values)
    assert all(r["skill"] not in skills[r["profile_id"]] and r["gain"] == r["monthly_with"] - r["monthly_now"] for r in values)

"""Word tables of any size: the same results as the built-in rules and as plain loops."""

import os
import time

import pytest
from pyspark.sql import functions as F

from paylens import vocab
from paylens.functions import extract_city
from paylens.operators import dictionary
from paylens.plans import postings, skills


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cities_equal_the_built_in_rule(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/postings_raw.parquet")
    lines = [" 南京市·鼓楼区", "北京科技公司", "上海 深圳", "·北京", "南京·", "合肥　", "公司·南京", "", "南京大学·北京"]
    odd = spark.createDataFrame([("\n".join(lines[i:] + lines[:i][::-1]),) for i in range(len(lines))] + [(None,)], "raw_text string")
    both = raw.select("raw_text").union(odd).withColumn("want", extract_city(F.col("raw_text")))
    assert dictionary.with_city(both, vocab.CITIES).where(~F.col("city_clean").eqNullSafe(F.col("want"))).count() == 0


@pytest.mark.parametrize("most", [7, 200_000])
def test_supply_and_demand(spark, data_root, most, monkeypatch):
    folder = os.path.join(data_root, "odd")
    monkeypatch.setattr(dictionary, "MOST_WORDS", most)
    offered = {}
    for r in spark.read.parquet(f"{folder}/candidate_profiles.parquet").collect():
        for name in {s.strip().lower() for s in r.skills or [] if s} - {""}:
            offered[name] = offered.get(name, 0) + 1
    rows = postings.clean_table(spark, folder).select("title", "raw_text", "avg_salary").collect()
    texts = [(f"{r.title} {r.raw_text}".lower(), r.avg_salary) for r in rows if r.title is not None and r.raw_text is not None]
    found = {r.skill: tuple(r)[1:] for r in skills.skill_supply_and_demand(spark, folder).collect()}
    assert found.keys() == offered.keys() and len(offered) > 7
    for name, n in offered.items():
        pay = [p for t, p in texts if name in t]
        assert found[name] == (n, len(pay), pytest.approx(sum(pay) / len(pay)) if pay else None)


def test_time_hardly_grows_with_the_words(spark):
    texts = spark.range(20_000).select(F.concat_ws(" ", F.lit("数据 c++ 分析"), *(F.hex(F.xxhash64("id", F.lit(i))) for i in range(40))).alias("t")).cache()
    texts.count()

    def seconds(words):
        start = time.perf_counter()
        found = texts.select(F.explode(dictionary.found_words(F.col("t"), words)).alias("w")).groupBy("w").count().collect()
        assert ("c++", 20_000) in {tuple(r) for r in found}
        return time.perf_counter() - start

    few = [f"word {i}" for i in range(10)] + ["c++"]
    seconds(few)
    assert seconds([f"word {i}" for i in range(20_000)] + ["c++"]) < 5 * seconds(few) + 2

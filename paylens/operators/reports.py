"""Market reports over the clean table.

Each report is one aggregation with map-side partial aggregation, so a hot
city or degree never lands whole in one task.  Shares and rankings are
computed on the aggregated rows, whose count is bounded by the number of
groups, never by the number of postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens import vocab
from paylens.operators.cleaning import flag_columns


def _trunc(c: Column) -> Column:
    """Truncate a double toward zero to a bigint (null stays null)."""
    return c.cast("bigint")


def market_kpis(clean: DataFrame, annual_months: int = vocab.KPI_ANNUAL_MONTHS) -> DataFrame:
    """Posting count, truncated mean and median pay, top annual pay in 10,000s, city count."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_postings"),
        _trunc(F.avg("avg_salary")).alias("mean_salary"),
        _trunc(F.median("avg_salary")).alias("median_salary"),
        _trunc(F.max("avg_salary") * annual_months / 10000).alias("top_annual_wan"),
        F.count_distinct("city_clean").alias("n_cities"),
    )


def city_salary_ranking(clean: DataFrame, city_col: str = "city_clean", min_count: int = 2) -> DataFrame:
    """Mean pay and count per city with at least ``min_count`` postings, lowest mean first."""
    return (
        clean.groupBy(city_col)
        .agg(F.avg("avg_salary").alias("mean_salary"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
        .orderBy("mean_salary", city_col)
    )


def degree_distribution(labelled: DataFrame) -> DataFrame:
    """Postings per degree label and each label's share, most common first."""
    counts = labelled.groupBy("degree_label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("degree_label", "n", (F.col("n") / total).alias("share")).orderBy(
        F.desc("n"), "degree_label"
    )


def premium_table(df: DataFrame, value_col: str, flags: list[tuple[str, str]]) -> DataFrame:
    """Per flag: mean of ``value_col`` where the flag is 1 minus where it is 0.

    One aggregation computes both means for every flag; a flag is left out
    when either side has no value.  Ordered by premium descending, then name.
    """
    aggs = []
    for i, (_, c) in enumerate(flags):
        flag = F.col(f"`{c}`")
        aggs.append(F.avg(F.when(flag == 1, F.col(value_col))).alias(f"w{i}"))
        aggs.append(F.avg(F.when(flag == 0, F.col(value_col))).alias(f"o{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("skill"), (F.col(f"w{i}") - F.col(f"o{i}")).alias("premium"))
            for i, (name, _) in enumerate(flags)
        ]
    )
    return (
        wide.select(F.inline(rows))
        .where(F.col("premium").isNotNull())
        .orderBy(F.desc("premium"), "skill")
    )


def skill_premium(clean: DataFrame) -> DataFrame:
    """Pay premium of each skill flag in the clean table."""
    return premium_table(clean, "avg_salary", flag_columns(clean))


def distinct_cities(clean: DataFrame) -> DataFrame:
    """Sorted distinct non-null cities."""
    return clean.select("city_clean").where(F.col("city_clean").isNotNull()).distinct().orderBy("city_clean")


def export_summary(export: DataFrame) -> DataFrame:
    """Exported row count and truncated mean monthly pay."""
    return export.agg(F.count(F.lit(1)).alias("n_rows"), _trunc(F.avg("avg_salary")).alias("mean_salary"))


def salary_by_degree_label(export: DataFrame) -> DataFrame:
    """Mean pay per degree label, lowest first."""
    return (
        export.groupBy("degree_label")
        .agg(F.avg("avg_salary").alias("mean_salary"))
        .orderBy("mean_salary", "degree_label")
    )


BOX_LABELS = ("大专", "本科", "硕士", "博士")


def salary_box_stats(export: DataFrame, labels=BOX_LABELS) -> DataFrame:
    """Box-plot figures per degree label: quartiles, 1.5-IQR whiskers, outliers.

    Everything is computed from a histogram of (label, salary) counts, built
    with partial aggregation in one scan; salaries take few distinct values, so
    the histogram is small however many postings there are.  Quartiles
    interpolate linearly at position ``p * (n - 1)`` of the sorted values,
    located by running counts over each label's histogram.
    """
    v = F.col("avg_salary")
    hist = (
        export.where(F.col("degree_label").isin(*labels))
        .groupBy("degree_label", "avg_salary")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    by_label = Window.partitionBy("degree_label")
    running = by_label.orderBy("avg_salary").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select("*", F.sum("c").over(running).alias("cum"), F.sum("c").over(by_label).alias("n"))

    def value_at(index: Column) -> Column:
        return F.min(F.when((F.col("cum") - F.col("c") <= index) & (index < F.col("cum")), v))

    aggs = [F.max("n").alias("n")]
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = F.lit(p) * (F.col("n") - 1)
        aggs += [value_at(F.floor(pos)).alias(f"{name}_lo"), value_at(F.ceil(pos)).alias(f"{name}_hi"),
                 F.max(pos - F.floor(pos)).alias(f"{name}_f")]
    qs = ranked.groupBy("degree_label").agg(*aggs).select(
        "degree_label",
        "n",
        *[(F.col(f"{q}_lo") + F.col(f"{q}_f") * (F.col(f"{q}_hi") - F.col(f"{q}_lo"))).alias(q) for q in ("q1", "median", "q3")],
    )
    fenced = qs.withColumn("lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    # At most one row per label: a broadcast whose size the label list bounds.
    whiskers = (
        hist.join(F.broadcast(fenced.select("degree_label", "lo_fence", "hi_fence")), "degree_label")
        .groupBy("degree_label")
        .agg(
            F.min(F.when(v >= F.col("lo_fence"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("hi_fence"), v)).alias("whisker_high"),
            F.sum(F.when((v < F.col("lo_fence")) | (v > F.col("hi_fence")), F.col("c")).otherwise(0)).alias("n_outliers"),
        )
    )
    order = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("degree_label"))
    return (
        fenced.join(whiskers, "degree_label")
        .orderBy(order)
        .select("degree_label", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
    )


def approx_salary_quantiles_by_city(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of pay per city; rank error at most n / ``accuracy``.

    ``percentile_approx`` keeps a bounded sketch per city and merges sketches
    across partitions, so a city with a third of all postings costs no more
    memory than a small one.
    """
    return (
        clean.groupBy("city_clean")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("avg_salary", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        .select(
            "city_clean",
            "n",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def approx_distinct_postings(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row and null-text counts with a HyperLogLog++ estimate of distinct texts."""
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("raw_text").isNull()).alias("n_null_text"),
        F.approx_count_distinct("raw_text", rsd).cast("double").alias("distinct_texts"),
    )


def market_dashboard(labelled: DataFrame, annual_months: int = vocab.KPI_ANNUAL_MONTHS) -> DataFrame:
    """All market-overview numbers as one long (panel, item, metric, value) table.

    Headline figures and skill premiums come from one aggregate over all rows,
    which gives its row even when there are no postings; figures per city and
    degree label from a second one. Pass a stored table: it is read twice.
    """
    flags = flag_columns(labelled)
    salary = F.col("avg_salary")
    means = [F.avg(F.when(F.col(f"`{c}`") == v, salary)).alias(f"{side}{i}") for i, (_, c) in enumerate(flags) for side, v in (("w", 1), ("o", 0))]
    totals = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(salary).alias("mean"),
        F.median(salary).alias("median"),
        F.max(salary).alias("max"),
        F.count_distinct("city_clean").alias("n_cities"),
        *means,
    )

    def entry(panel: str, item: Column, metric: str, value: Column) -> Column:
        return F.struct(F.lit(panel).alias("panel"), item.alias("item"), F.lit(metric).alias("metric"), value.cast("double").alias("value"))

    headline = [
        entry("kpi", F.lit(""), "rows", F.col("n")),
        entry("kpi", F.lit(""), "mean", _trunc(F.col("mean"))),
        entry("kpi", F.lit(""), "median", _trunc(F.col("median"))),
        entry("kpi", F.lit(""), "top_annual_wan", _trunc(F.col("max") * annual_months / 10000)),
        entry("kpi", F.lit(""), "cities", F.col("n_cities")),
    ]
    premiums = F.array(*(entry("skill", F.lit(name), "premium", F.col(f"w{i}") - F.col(f"o{i}")) for i, (name, _) in enumerate(flags)))
    overall = totals.select(F.inline(F.concat(F.array(*headline), F.filter(premiums, lambda r: r["value"].isNotNull()))))

    groups = labelled.groupingSets([["city_clean"], ["degree_label"]], "city_clean", "degree_label").agg(
        F.count(F.lit(1)).alias("n"), F.avg(salary).alias("mean"), F.grouping_id().alias("gid")
    )
    # gid is 1 for a city and 2 for a degree label. Only the few labels share a window.
    per_city = F.col("gid") == 1
    groups = groups.withColumn("total", F.sum("n").over(Window.partitionBy("gid", F.when(per_city, F.col("city_clean")))))
    city, label = F.col("city_clean"), F.col("degree_label")
    rows = F.when(per_city, F.array(entry("city", city, "mean", F.col("mean")), entry("city", city, "count", F.col("n")))).otherwise(
        F.array(entry("degree", label, "count", F.col("n")), entry("degree", label, "share", F.col("n") / F.col("total")))
    )
    return overall.union(groups.where(~per_city | (F.col("n") > 1)).select(F.inline(rows)))


def salary_by_experience(clean: DataFrame) -> DataFrame:
    """Pay curve over required experience: postings, mean and median pay per
    ``exp_years`` value, fewest years first."""
    return (
        clean.groupBy("exp_years")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("avg_salary").alias("mean_salary"),
            F.median("avg_salary").alias("median_salary"),
        )
        .orderBy("exp_years")
    )


def city_degree_salary(labelled: DataFrame, min_count: int = 2) -> DataFrame:
    """Mean pay per (city, degree label) cell with at least ``min_count``
    postings: where a degree is worth most.  One two-key aggregation."""
    return (
        labelled.groupBy("city_clean", "degree_label")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("avg_salary").alias("mean_salary"))
        .where(F.col("n") >= min_count)
        .orderBy("city_clean", "degree_label")
    )


def monthly_salary_trend(clean: DataFrame, time_col: str = "captured_at") -> DataFrame:
    """Pay over time: postings, mean and median monthly pay per calendar month
    of ``time_col`` in the session time zone, oldest month first."""
    month = F.date_trunc("month", F.col(time_col)).alias("month")
    return (
        clean.groupBy(month)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("avg_salary").alias("mean_salary"),
            F.median("avg_salary").alias("median_salary"),
        )
        .orderBy("month")
    )

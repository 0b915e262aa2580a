"""Data-quality checks over raw postings and the clean table.

Checks return DataFrames rather than printing.  Each is a single aggregation
(with map-side partial aggregation); verdicts that compare groups are made
on the aggregated rows, whose count is bounded by the number of degree codes.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import vocab
from paylens.functions import degree_label, parse_degree
from paylens.operators.cleaning import in_band, with_salary

log = logging.getLogger("paylens")

DEGREE_PAIRS = ((2, 1), (3, 2))


def _filtered(clean: DataFrame) -> Column:
    return (F.col("degree_value") > 0) & in_band(F.col("avg_salary"))


def degree_code_counts(clean: DataFrame) -> DataFrame:
    """Rows per degree code, in code order."""
    return clean.groupBy("degree_value").agg(F.count(F.lit(1)).alias("n")).orderBy("degree_value")


def salary_outlier_counts(clean: DataFrame) -> DataFrame:
    """Rows with a midpoint strictly above 50,000 and strictly below 2,000."""
    return clean.agg(
        F.count_if(F.col("avg_salary") > vocab.BAND_HIGH).alias("n_above"),
        F.count_if(F.col("avg_salary") < vocab.BAND_LOW).alias("n_below"),
    )


def degree_salary_stats(clean: DataFrame) -> DataFrame:
    """Mean, count and interpolated median pay per stated degree inside the band."""
    return (
        clean.where(_filtered(clean))
        .groupBy("degree_value")
        .agg(
            F.avg("avg_salary").alias("mean_salary"),
            F.count(F.lit(1)).alias("n"),
            F.median("avg_salary").alias("median_salary"),
        )
        .select(
            "degree_value",
            degree_label(F.col("degree_value")).alias("degree_label"),
            "mean_salary",
            "n",
            "median_salary",
        )
        .orderBy("degree_value")
    )


def degree_monotonicity(stats: DataFrame, pairs=DEGREE_PAIRS) -> DataFrame:
    """Verdicts that pay rises with degree for each (higher, lower) pair present.

    The per-degree means are pivoted into one row by conditional aggregation
    over the stats (at most one row per degree), then one row per pair with
    both sides present is emitted; a tie fails.
    """
    codes = sorted({c for p in pairs for c in p})
    wide = stats.agg(
        *[F.max(F.when(F.col("degree_value") == c, F.col("mean_salary"))).alias(f"m{c}") for c in codes]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(hi).alias("higher"),
                F.lit(lo).alias("lower"),
                F.col(f"m{hi}").alias("mean_higher"),
                F.col(f"m{lo}").alias("mean_lower"),
                (F.col(f"m{hi}") > F.col(f"m{lo}")).alias("passed"),
            )
            for hi, lo in pairs
        ]
    )
    return (
        wide.select(F.inline(rows))
        .where(F.col("mean_higher").isNotNull() & F.col("mean_lower").isNotNull())
        .orderBy("higher")
    )


FUNNEL_STAGES = ("loaded", "salary_parsed", "in_band", "export_band", "degree_known", "below_50000")


def filter_funnel(raw: DataFrame) -> DataFrame:
    """Rows left and removed at each cleaning and training filter, in one pass."""
    parsed = with_salary(raw.select("salary", "raw_text"))
    avg = F.col("avg_salary")
    band = in_band(avg)
    known = band & (parse_degree(F.col("raw_text")) > 0)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count(avg).alias("salary_parsed"),
        F.count_if(band).alias("in_band"),
        F.count_if(band).alias("export_band"),
        F.count_if(known).alias("degree_known"),
        F.count_if(known & (avg < vocab.BAND_HIGH)).alias("below_50000"),
    )
    rows = []
    for i, stage in enumerate(FUNNEL_STAGES):
        removed = F.lit(0).cast("bigint") if i == 0 else F.col(FUNNEL_STAGES[i - 1]) - F.col(stage)
        rows.append(
            F.struct(
                F.lit(i + 1).alias("step"),
                F.lit(stage).alias("stage"),
                F.col(stage).alias("rows_left"),
                removed.alias("rows_removed"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def city_spot_check(clean: DataFrame, order_col: str = "row_no", n: int = 5) -> DataFrame:
    """The last ``n`` clean rows by arrival order with their city and full text."""
    return clean.orderBy(F.desc(order_col)).limit(n).select(order_col, "city_clean", "raw_text")


def training_guards(clean: DataFrame, min_rows: int = vocab.MIN_TRAINING_ROWS) -> DataFrame:
    """Row counts before and after the training filters, and the degree-0 check."""
    training = (F.col("degree_value") > 0) & (F.col("avg_salary") < vocab.BAND_HIGH)
    return clean.agg(
        F.count(F.lit(1)).alias("n_clean"),
        F.count_if(training).alias("n_training"),
        F.count_if(training & (F.col("degree_value") == 0)).alias("_n_degree0"),
    ).select(
        "n_clean",
        "n_training",
        ((F.col("n_clean") >= min_rows) & (F.col("n_training") >= min_rows)).alias("ok"),
        (F.col("_n_degree0") > 0).alias("degree0_features"),
    )


def enforce_training_guards(guards_row) -> None:
    """Raise when too few rows remain; warn when degree 0 reaches the features."""
    if guards_row["degree0_features"]:
        log.warning("degree 0 reaches the training features; the degree filter is not applied")
    if not guards_row["ok"]:
        raise ValueError(
            f"too few rows to train: {guards_row['n_clean']} clean, {guards_row['n_training']} after filters"
        )


def quality_report(clean: DataFrame) -> DataFrame:
    """Degree counts, out-of-band counts, per-degree stats and the ordering
    verdicts as one long (check, item, value) table, from one aggregation.

    The rows per degree code, a handful, are gathered into one row, which is
    there even when the table is empty.
    """
    avg, filt = F.col("avg_salary"), _filtered(clean)
    per_degree = clean.groupBy("degree_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(avg > vocab.BAND_HIGH).alias("above"),
        F.count_if(avg < vocab.BAND_LOW).alias("below"),
        F.count_if(filt).alias("n_f"),
        F.avg(F.when(filt, avg)).alias("mean_f"),
        F.median(F.when(filt, avg)).alias("median_f"),
    )
    whole = per_degree.agg(
        F.collect_list(F.struct("*")).alias("degrees"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("above", "below", "n_f")),
        *(F.max(F.when(F.col("degree_value") == code, F.col("mean_f"))).alias(f"m{code}") for code in (1, 2, 3)),
    )

    def row(check: str, value: Column, item: Column | None = None) -> Column:
        item = F.lit("") if item is None else item
        return F.struct(F.lit(check).alias("check"), item.alias("item"), value.cast("double").alias("value"))

    def stats(d: Column) -> Column:
        label = degree_label(d["degree_value"])
        return F.array(row("degree_mean", d["mean_f"], label), row("degree_count_filtered", d["n_f"], label), row("degree_median", d["median_f"], label))

    # Comparing with a missing mean gives null, and such verdicts are left out.
    verdicts = F.array(row("bachelor_over_college", F.col("m2") > F.col("m1")), row("master_over_bachelor", F.col("m3") > F.col("m2")))
    stated = F.filter("degrees", lambda d: d["degree_value"].between(1, 4) & (d["n_f"] > 0))
    rows = F.concat(
        F.transform("degrees", lambda d: row("degree_count", d["n"], d["degree_value"].cast("string"))),
        F.array(row("above_50000", F.col("above")), row("below_2000", F.col("below")), row("filtered_rows", F.col("n_f"))),
        F.flatten(F.transform(stated, stats)),
        F.filter(verdicts, lambda v: v["value"].isNotNull()),
    )
    return whole.select(F.inline(rows))

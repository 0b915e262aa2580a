"""Sample documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting scales the token total of every (source, language,
topic) cell until all three marginals match; a document's weight is its cell's, scaled
to the wanted size of the sample. Weights above one are copies that are wanted for sure.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.text import cut_lineage

#: Topics by the words that mark them; the first that matches counts, else "general".
TOPIC_PATTERNS = {
    "legal": r"[Ll]icen[sc]e|LICEN[SC]E|[Cc]opyright|COPYRIGHT",
    "contact": r"@[\w-]+\.\w|\+\d{1,3} ?\(\d",
    "tables": r" \| \S+ \| ",
}
MARGINS = ("source", "lang", "topic")
#: Up to so many cells are fitted in memory, more by Spark; the results are the same.
MAX_LOCAL_CELLS = 100_000
#: Targets are the present token shares to this power, so small categories gain.
TEMPERING = 0.9


def topic_of(text: Column, patterns: dict[str, str] = TOPIC_PATTERNS) -> Column:
    """Name of the first topic whose pattern the text contains, else "general"."""
    found = F.lit("general")
    for name, pattern in reversed(patterns.items()):
        found = F.when(text.rlike(pattern), F.lit(name)).otherwise(found)
    return found


def rake(cells: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], rounds: int = 500, close: float = 1e-9) -> list[np.ndarray]:
    """Factors per category of each margin that make the sums of ``cells`` match ``targets``.

    ``places`` holds each cell's category number in each margin. A category
    without tokens keeps the factor one.
    """
    factors = [np.ones(len(t)) for t in targets]
    for _ in range(rounds):
        worst = 0.0
        for k, target in enumerate(targets):
            fitted = cells * np.prod([f[p] for f, p in zip(factors, places, strict=True)], axis=0)
            sums = np.bincount(places[k], fitted, len(target))
            step = np.divide(target, sums, out=np.ones(len(target)), where=sums > 0)
            worst = max(worst, float(np.abs(step - 1).max(initial=0)))
            factors[k] *= step
        if worst < close:
            break
    return factors


def target_shares(cells: DataFrame, margin: str, own: dict[str, float] | None) -> DataFrame:
    """(margin, target) for every category in ``cells``; targets sum to one.

    Without ``own`` shares they are the present totals to the power TEMPERING. With
    them, "other" keeps its present share unless it has one of its own.
    """
    totals = cells.groupBy(margin).agg(F.sum("n").cast("double").alias("n"))
    everything = Window.partitionBy(F.lit(0))
    if not own:
        scaled = totals.select(margin, F.pow("n", F.lit(TEMPERING)).alias("t"))
        return scaled.join(F.broadcast(scaled.agg(F.sum("t").alias("sum")))).select(margin, (F.col("t") / F.col("sum")).alias("target"))
    # At most one row for each share given, and "other".
    wanted = F.element_at(F.create_map(*(F.lit(v) for x, t in own.items() for v in (x, float(t)))), F.col(margin))
    rows = totals.select(margin, wanted.alias("own"), (F.col("n") / F.sum("n").over(everything)).alias("present"))
    pooled = F.coalesce(F.sum(F.when(F.col("own").isNull(), F.col("present"))).over(everything), F.lit(0.0))
    return rows.select(margin, F.coalesce(F.col("own") / F.sum("own").over(everything) * (1 - pooled), "present").alias("target"))


def fitted_cells(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 500, close: float = 1e-9) -> DataFrame:
    """``cells`` with a factor each that makes the sums of all margins match ``targets``."""
    if cells.count() <= MAX_LOCAL_CELLS:
        rows = cells.toPandas()
        counts, places, shares = rows["n"].to_numpy(float) / max(1, rows["n"].sum()), [], []
        for m, target in targets.items():
            table = target.toPandas().sort_values(m)
            places.append(np.searchsorted(table[m].to_numpy(), rows[m].to_numpy()))
            shares.append(table["target"].to_numpy(float))
        rows["factor"] = np.prod([f[p] for f, p in zip(rake(counts, places, shares), places, strict=True)], axis=0)
        schema = ", ".join([*(f"{m} string" for m in targets), "factor double"])
        return F.broadcast(cells.sparkSession.createDataFrame(list(rows[[*targets, "factor"]].itertuples(index=False, name=None)), schema))
    targets = {m: cut_lineage(t) for m, t in targets.items()}
    total = float(cells.agg(F.sum("n")).first()[0] or 1)
    fitted = cells.withColumns({"n": F.col("n") / F.lit(total), "factor": F.lit(1.0)})
    for _ in range(rounds):
        for m, target in targets.items():
            sums = fitted.groupBy(m).agg(F.sum(F.col("n") * F.col("factor")).alias("sum"))
            steps = sums.join(target, m).select(m, F.when(F.col("sum") > 0, F.col("target") / F.col("sum")).otherwise(1.0).alias(f"step_{m}"))
            fitted = fitted.join(steps, m).withColumn("factor", F.col("factor") * F.col(f"step_{m}"))
        fitted = cut_lineage(fitted)
        worst = fitted.agg(F.max(F.greatest(*(F.abs(F.col(f"step_{m}") - 1) for m in targets)))).first()[0]
        fitted = fitted.select(*targets, "n", "factor")
        if worst < close:
            break
    return fitted.drop("n")


def sampling_plan(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 17, share: float | None = None) -> DataFrame:
    """Every row of ``docs`` with the columns topic, n_tokens, weight, probability, copies and sampled.

    ``share`` is the wanted size of the sample, as a share of all tokens. A row's
    ``weight`` is how many copies of it the sample should hold on average, ``copies``
    how many it does hold, ``probability`` the chance of at least one. Without
    ``share``, the sample is the largest that needs no copies; a tiny category that
    should grow then makes it small.

    ``targets`` gives the wanted share per category of any margin; a margin
    without targets gets tempered shares of what is there. Shares are scaled to
    one. A text's tokens are estimated as its white-space characters plus one. A
    null category is "unknown"; in a margin with targets, a category without one
    falls under "other", which keeps its present share. The choice hashes id and text, so it repeats
    exactly and repeated rows fare alike. Columns of ``docs`` with the names of
    the new ones are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.withColumns({"topic": topic_of(text), "n_tokens": F.length(text) - F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")) + 1})
    targets = {m: {str(x): t for x, t in (targets or {}).get(m, {}).items()} for m in MARGINS}
    for m, own in targets.items():
        name = F.coalesce(F.col(m).cast("string"), F.lit("unknown"))
        rows = rows.withColumn(f"_{m}", F.when(name.isin(*own), name).otherwise("other") if own else name)
    cells = cut_lineage(rows.groupBy(*(f"_{m}" for m in MARGINS)).agg(F.sum("n_tokens").alias("n")))
    fitted = fitted_cells(cells, {f"_{m}": target_shares(cells, f"_{m}", own) for m, own in targets.items()})
    scale = share or 1.0 / (fitted.agg(F.max("factor")).first()[0] or 1.0)

    columns = [c for c in rows.columns if c not in {"weight", "probability", "copies", "sampled", *(f"_{m}" for m in MARGINS)}]
    rows = rows.join(fitted, [f"_{m}" for m in MARGINS]).select(*columns, (F.col("factor") * F.lit(float(scale))).alias("weight"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(2**53))
    whole = F.floor(F.col("weight") + F.lit(1e-9))
    copies = whole + (chance < F.col("weight") - whole).cast("long")
    return rows.withColumns({"probability": F.least(F.lit(1.0), F.col("weight")), "copies": copies, "sampled": copies > 0})

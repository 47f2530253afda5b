"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to repeat or thin out its
documents that meet the target, entropy balancing picks the rates that stray least from
taking every document once. By duality those are exponentially tilted: a document of
size s gets the rate ``min(cap, exp(tilt * sqrt(s / mean)))``, with one multiplier
``tilt`` per source. (Rates are weighed by the root of the size, so that thinning out a
source doesn't strip it of its long texts.) The dual is convex; Newton steps, kept inside
a shrinking bracket, solve it for all sources at once on counts of documents by size.

The rates become whole copies by systematic rounding along the documents sorted by size:
neighbours have similar sizes, so the words that one gains the next gives back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalstar.llm.storage import forget, saved, saved_at

WORD = r"[^\x20\x09-\x0D]+"

#: Rates are rounded to parts of this, so that their running sums are exact and reruns agree.
UNIT = 1_000_000

#: A source counts as balanced when its expected words are this near to the target.
TOLERANCE = 1e-7


def targets(sizes: DataFrame, weights: list[int], cap: float) -> DataFrame:
    """Target words per source from ``sizes`` (``source``, ``size``).

    Sources in code-point order, NULL last, take the ``weights`` in turn and share all
    words by weight. No target exceeds ``cap`` times the source's words; the excess is
    shared among the others by weight. Returns ``source``, ``source_size``, ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", weight.cast("double"))
              .withColumn("most", F.col("source_size") * F.lit(float(cap))))
    # Sources reach their caps in this order as the level (words per unit of weight) rises.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = source.withColumn("level", left / F.sum("weight").over(onwards))
    first_free = F.min(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everyone)
    return level.withColumn("at", first_free["level"]).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("at") * F.col("weight"), "most")).alias("target"))


def tilts(sizes: DataFrame, goals: DataFrame, cap: float, max_steps: int = 60) -> DataFrame:
    """The dual solution: ``goals`` with ``mean`` and ``tilt`` per source.

    ``sizes`` has ``source`` and ``size`` per document, ``goals`` the columns of :func:`targets`.
    """
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    scale = counts.groupBy("source").agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"), F.min("size").alias("least"))
    counts = saved(counts.alias("c").join(scale.alias("s"), F.expr("c.source <=> s.source")).select(
        "c.source", "size", "n", F.sqrt(F.col("size") / F.col("mean")).alias("x")), "size-counts")
    share = F.col("target") / F.col("source_size")
    least_x = F.sqrt(F.col("least") / F.col("mean"))
    state = goals.alias("g").join(scale.alias("s"), F.expr("g.source <=> s.source")).select(
        "g.*", "mean",
        F.least(F.lit(0.0), F.log(share) / least_x).alias("low"),
        F.when(share > 1, F.log(F.lit(float(cap))) / least_x).otherwise(0.0).alias("high"),
    ).withColumn("tilt", F.when(share >= cap * (1 - TOLERANCE), F.col("high")).otherwise(F.lit(0.0)))
    state, path = saved_at(state.withColumn("off", F.lit(1.0)), "tilts")
    for _ in range(max_steps):
        following, new_path = saved_at(_newton_step(counts, state, cap), "tilts")
        forget(state, path)
        state, path = following, new_path
        if not state.where(F.abs("off") > TOLERANCE).limit(1).count():
            break
    return state


def _newton_step(counts: DataFrame, state: DataFrame, cap: float) -> DataFrame:
    """One Newton step on the logarithm of the expected words of every source."""
    rate = F.exp(F.col("tilt") * F.col("x"))
    words = F.col("n") * F.col("size")
    sums = (counts.alias("c").join(state.select("source", "tilt").alias("t"), F.expr("c.source <=> t.source"))
            .groupBy("c.source").agg(
                F.sum(words * F.least(rate, F.lit(float(cap)))).alias("expected"),
                F.sum(F.when(rate < cap, words * rate * F.col("x")).otherwise(0.0)).alias("slope")))
    off = F.log(F.col("expected") / F.col("target"))
    moved = state.drop("off").alias("s").join(sums.alias("e"), F.expr("s.source <=> e.source")).select(
        "s.*", "expected", "slope", off.alias("off")).withColumn(
        "low", F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low"))).withColumn(
        "high", F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high")))
    newton = F.col("tilt") - F.col("off") * F.col("expected") / F.col("slope")
    inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
    step = F.when(F.abs("off") <= TOLERANCE, F.col("tilt")).when(
        inside, F.try_add(newton, F.lit(0.0))).otherwise((F.col("low") + F.col("high")) / 2)
    return moved.withColumn("tilt", step).select(
        "source", "source_size", "target", "mean", "low", "high", "tilt", "off")


def _copies(rated: DataFrame, rows_per_bin: int) -> DataFrame:
    """Whole ``copies`` from ``rate`` by systematic rounding, the longest documents first.

    Documents of a source are dealt into bins of similar size, large bins again by a hash,
    so that no source has to pass through one task; a table of bins carries the running sums.
    """
    band = F.floor(F.log2(F.greatest("size", F.lit(1))) * 4).cast("int")
    rated = rated.withColumn("band", band)
    loads = rated.groupBy("source", "band").agg(F.ceil(F.count("*") / rows_per_bin).alias("parts"))
    binned = rated.alias("r").join(loads.alias("l"), F.expr("r.source <=> l.source AND r.band = l.band")).select(
        "r.*", F.pmod(F.xxhash64("r.doc_id", "r.size"), F.col("parts")).alias("part"))
    units = F.round(F.col("rate") * UNIT).cast("long")
    binned = binned.withColumn("whole", F.floor(units / UNIT)).withColumn("rest", units % UNIT)
    bins = binned.groupBy("source", "band", "part").agg(F.sum("rest").alias("sum"))
    earlier = Window.partitionBy("source").orderBy(F.desc("band"), "part").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("offset", F.coalesce(F.sum("sum").over(earlier), F.lit(0)) + UNIT // 2)
    inside = Window.partitionBy("source", "band", "part").orderBy(F.desc("size"), F.xxhash64("doc_id"), "doc_id")
    running = binned.withColumn("upto", F.sum("rest").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    placed = running.alias("r").join(bins.alias("b"), F.expr("r.source <=> b.source AND r.band = b.band AND r.part = b.part"))
    upto = F.col("offset") + F.col("upto")
    return placed.select("r.*", (F.col("whole") + F.floor(upto / UNIT) - F.floor((upto - F.col("rest")) / UNIT)).cast("long").alias("copies"))


def mix(docs: DataFrame, weights: list[int], cap: int = 3, rows_per_bin: int = 50_000) -> DataFrame:
    """How often each of ``docs`` (``doc_id``, ``text``, ``source``) enters the mix.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words of the
    whole text; 0 for NULL), ``source_size``, ``target``, ``rate``, ``copies`` (0 to
    ``cap``) and ``taken`` (``size * copies``). Rows that are equal in id and size may
    get different copies. Empty documents count as copied once, which adds no words. The
    same input gives the same mix.
    """
    sizes = saved(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    goals = saved(targets(sizes, weights, cap), "targets")
    solved = tilts(sizes, goals, cap).select("source", "mean", "tilt")
    goals = goals.alias("g").join(solved.alias("t"), F.expr("g.source <=> t.source"), "left").select("g.*", "mean", "tilt")
    rate = F.least(F.lit(float(cap)), F.exp(F.col("tilt") * F.sqrt(F.col("size") / F.col("mean"))))
    rated = sizes.alias("d").join(goals.alias("g"), F.expr("d.source <=> g.source")).select(
        "d.*", "source_size", "target", F.when(F.col("size") > 0, F.round(rate, 6)).otherwise(1.0).alias("rate"))
    return _copies(rated, rows_per_bin).select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        F.least("copies", F.lit(cap)).alias("copies")).withColumn("taken", F.col("size") * F.col("copies"))


"""Mixing sources to tempered weights.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources alike)
and 1 (as they are).  The exponent is found by bisection: the largest at which the weights are as
even as wished, or a larger one if small sources would otherwise be repeated too often.  The
weights become a schedule of blocks: every document gets a place in each pass over its source
from a hash, passes are laid end to end, and equal stretches of them are the blocks, so each
block holds the sources in their weights.  All steps are DataFrame expressions, and apart from
one row for each source and slice of hashes nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import attach_groups, materialize

#: Entropy of the weights as a share of its maximum, and passes over a source at most.
EVENNESS, MAX_PASSES = 0.95, 4.0
BLOCKS = 1000
#: Hashes are 40-bit numbers; a source's last pass is cut in one of 1024 slices of them.
HASH_BITS, SLICE_BITS = 40, 30


def token_count(text: Column) -> Column:
    """Words and one end mark, so that no document is free."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _bisect(holds) -> Column:
    """The exponent between 0 and 1 where ``holds`` turns false, going up."""
    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))

    def step(at: Column, _: Column) -> Column:
        middle = (at.low + at.high) / 2
        fine = holds(middle)
        return F.struct(F.when(fine, middle).otherwise(at.low).alias("low"), F.when(fine, at.high).otherwise(middle).alias("high"))

    return F.when(holds(F.lit(1.0)), F.lit(1.0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(40)), start, step, lambda at: at.high))


def source_weights(sizes: DataFrame, evenness: float = EVENNESS, max_passes: float = MAX_PASSES,
                   budget: int | None = None) -> DataFrame:
    """(source, tokens, weight, passes) from (source, tokens), one row for each source.

    ``passes`` is how often a source is gone through.  Without a ``budget`` in tokens the mix is
    just large enough to use every document at least once.
    """
    one = sizes.agg(F.collect_list(F.struct("source", "tokens")).alias("sources"), F.sum("tokens").alias("total"))
    one = one.where("total > 0").withColumn("shares", F.transform("sources", lambda s: s.tokens / F.col("total")))
    one = one.withColumn("most", F.array_max("shares")).withColumn("fewest", F.array_min("shares"))

    def even(power: Column) -> Column:
        mass = _sum(F.transform("shares", lambda p: F.pow(p, power)))
        mean = _sum(F.transform("shares", lambda p: F.pow(p, power) * F.ln(p))) / mass
        return F.ln(mass) - power * mean >= evenness * F.ln(F.size("shares"))

    def repeated(power: Column) -> Column:
        if budget is None:
            return F.pow(F.col("most") / F.col("fewest"), 1 - power) > max_passes
        mass = _sum(F.transform("shares", lambda p: F.pow(p, power)))
        return F.pow(F.col("fewest"), power - 1) / mass * budget / F.col("total") > max_passes

    one = one.withColumn("power", F.greatest(_bisect(even), _bisect(repeated)))
    one = one.withColumn("mass", _sum(F.transform("shares", lambda p: F.pow(p, F.col("power")))))
    spread = one.select("total", "power", "mass", "most", F.explode("sources").alias("s"))
    share = F.col("s.tokens") / F.col("total")
    weight = F.pow(share, F.col("power")) / F.col("mass")
    passes = (F.pow(share / F.col("most"), F.col("power") - 1) if budget is None
              else weight * budget / F.col("s.tokens"))
    return spread.select("s.source", "s.tokens", weight.alias("weight"), passes.alias("passes"))


def place(doc_id: str, turn: Column) -> Column:
    """A document's place in one pass over its source."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), turn), 64 - HASH_BITS)


def schedule(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
             evenness: float = EVENNESS, max_passes: float = MAX_PASSES, budget: int | None = None) -> DataFrame:
    """(source, passes, full, last): whole passes over each source, and where its last one ends.

    ``last`` is the highest place still used in pass number ``full``; the tokens up to there miss
    the budget by less than one document (and its repeated rows, which share a place).
    """
    rows = materialize(docs.select(F.coalesce(F.col(source), F.lit("")).alias("source"), F.col(doc_id).alias("doc_id"),
                                   token_count(F.col(text)).alias("tokens")))
    sizes = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    plan = source_weights(sizes, evenness, max_passes, budget).withColumn("full", F.floor(F.col("passes") + 1e-9)).withColumn(
        "left", (F.col("passes") - F.col("full")) * F.col("tokens")).drop("tokens", "weight")
    plan = materialize(plan)
    placed = attach_groups(rows, plan, "source").withColumn("at", place("doc_id", F.col("full")))
    slices = placed.groupBy("source", "left", F.shiftright("at", SLICE_BITS).alias("slice")).agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("slice")
    cut = (slices.withColumn("sum", F.sum("tokens").over(before)).where(F.col("sum") > F.col("left"))
           .groupBy("source").agg(F.min(F.struct("slice", (F.col("sum") - F.col("tokens")).alias("before"))).alias("cut"))
           .select("source", "cut.slice", "cut.before"))
    inside = attach_groups(placed, cut, "source").where(F.shiftright("at", SLICE_BITS) == F.col("slice"))
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("at"))
    ends = (inside.withColumn("sum", F.col("before") + running).where(F.col("sum") <= F.col("left"))
            .groupBy("source").agg(F.max("at").alias("end")))
    start_of_slice = F.shiftleft("slice", SLICE_BITS) - 1
    return plan.join(cut, "source", "left").join(ends, "source", "left").select(
        "source", "passes", "full", F.coalesce("end", start_of_slice, F.lit(-1)).cast("long").alias("last"))


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        evenness: float = EVENNESS, max_passes: float = MAX_PASSES, budget: int | None = None,
        blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with a row for each use of a document, and columns ``pass``, ``block`` and ``place``.

    Read in the order of block and place, the rows are the mixed corpus.  A null source counts
    as the empty name; a null text has its end mark only.  Repeated rows are used alike.  Columns of
    ``docs`` with those three names are replaced; ``_source`` and ``_plan`` must not be among them.
    """
    plan = schedule(docs, doc_id, source, text, evenness, max_passes, budget).select(
        F.col("source").alias("_source"), F.struct("passes", "full", "last").alias("_plan"))
    used = docs.drop("pass", "block", "place").withColumn("_source", F.coalesce(F.col(source), F.lit("")))
    used = attach_groups(used, plan, "_source")
    used = used.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_plan.full"))))
    used = used.withColumn("place", place(doc_id, F.col("pass")))
    used = used.where((F.col("pass") < F.col("_plan.full")) | (F.col("place") <= F.col("_plan.last")))
    along = (F.col("pass") + F.col("place") / F.lit(float(1 << HASH_BITS))) / F.col("_plan.passes")
    return used.withColumn("block", F.least(F.floor(along * blocks), F.lit(blocks - 1))).drop("_source", "_plan")

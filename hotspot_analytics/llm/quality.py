"""Quality rules with risk-controlled cut-offs.

Every text gets counts of words, symbols, repeated lines and repeated word windows.  From these
comes its *junk share*: the largest share of the text that any one rule objects to.  How much
junk is too much is learned from labelled documents, separately for each stratum (language): a
cut-off is admissible if an exact binomial test shows, at a level shared out among the strata,
that it rejects at most a stated share of good documents.  Of the admissible cut-offs the one that
best separates good from bad labels is used.  Strata with too few labels to prove anything
reject by the fixed base rules alone.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import attach_groups, materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: At most this share of a stratum's good documents may be rejected ...
MAX_FALSE_REJECTION = 0.05
#: ... and the chance that any stratum breaks that limit is at most this.
ERROR_LEVEL = 0.1
#: Cut-offs are tried in steps of one over this number.
STEPS = 100


def _shifted(values: str, by: int, f) -> Column:
    """``f`` of each element and the one ``by`` places after it."""
    left = F.greatest(F.size(values) - by, F.lit(0))
    return F.zip_with(F.slice(values, 1, left), F.slice(values, by + 1, left), f)


def _pair_hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _share(part: str, whole: str) -> Column:
    """A ratio of counts between 0 and 1; 0 if there is nothing to count."""
    return F.coalesce(F.least(F.try_divide(part, whole), F.lit(1.0)), F.lit(0.0))


def quality_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word, symbol, repeated-line and repeated-window counts and the junk share.

    A null text has no words.  Windows are compared by 64-bit hashes of their words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.withColumn("_words", F.array_remove(F.split(body, WORD_GAP), ""))
        .withColumn("_lines", lines)
        .withColumn("n_symbols", F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("_marks", F.length(F.regexp_replace(body, r"[\p{L}\p{N}\s]+", "")))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("_n_lines", F.size("_lines"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_two", _shifted("_one", 1, _pair_hash))
        .withColumn("_four", _shifted("_two", 2, _pair_hash))
        .withColumn("_eight", _shifted("_four", 4, _pair_hash))
        .withColumn("_pairs", 1 - F.try_divide(F.size(F.array_distinct("_two")), F.size("_two")))
        .drop("_words", "_lines", "_one", "_two", "_four")
        # Only texts with a repeated window need the places of their windows.
        .withColumn("_eight", F.when(F.size(F.array_distinct("_eight")) < F.size("_eight"), F.col("_eight"))
                    .otherwise(F.array().cast("array<bigint>")))
        .withColumn("_eight", F.sort_array(F.transform("_eight", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .withColumn("_at", F.sort_array(F.array_distinct(F.flatten(_shifted(
            "_eight", 1, lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")))))))
        .withColumn("_steps", _shifted("_at", 1, lambda a, b: F.least(b - a, F.lit(WINDOW_WORDS))))
        .withColumn("n_repeat_words", F.when(F.size("_at") == 0, 0).otherwise(
            WINDOW_WORDS + F.aggregate("_steps", F.lit(0), lambda s, x: s + x)).cast("long"))
    )
    worst = F.greatest(_share("n_symbols", "n_words"), _share("_marks", "word_chars"),
                       _share("n_dup_lines", "_n_lines"), _share("n_repeat_words", "n_words"),
                       F.coalesce("_pairs", F.lit(0.0)))
    return counted.withColumn("junk_share", worst).drop(
        "_marks", "_n_lines", "_pairs", "_eight", "_at", "_steps")


def binomial_at_most(successes: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most ``successes`` in ``trials``, each of probability ``chance``."""
    odds = chance / (1 - chance)
    first = trials * F.log(F.lit(1 - chance))
    start = F.struct(first.alias("term"), F.exp(first).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc.term + F.log((trials - i + 1) / i * odds)
        return F.struct(term.alias("term"), (acc.total + F.exp(term)).alias("total"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), F.greatest(successes, F.lit(1)))).otherwise(
        F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, add, lambda acc: acc.total)


def cutoffs(labelled: DataFrame, strata: int, max_false_rejection: float = MAX_FALSE_REJECTION,
            error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, cutoff) from rows (stratum, junk_share, good); strata without a proven one are left out.

    Cut-offs are tested from lenient to strict, each at ``error_level / strata``; the false
    rejections only grow on that way, so the tests stop at the first that fails and need no
    further correction for the number of cut-offs.
    """
    steps = labelled.groupBy("stratum", F.floor(F.col("junk_share") * STEPS).alias("step")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    every = Window.partitionBy("stratum")
    down = every.orderBy(F.desc("step"))
    tried = steps.select(
        "stratum", "step",
        F.sum("good").over(down).alias("good_out"), F.sum("bad").over(down).alias("bad_out"),
        F.sum("good").over(every).alias("n_good"), F.sum("bad").over(every).alias("n_bad"))
    # With more than the allowed share rejected the test cannot succeed.
    possible = tried.where(F.col("good_out") <= F.col("n_good") * max_false_rejection)
    proven = possible.where(
        binomial_at_most(F.col("good_out"), F.col("n_good"), max_false_rejection) <= error_level / max(1, strata))
    gain = _share("bad_out", "n_bad") - _share("good_out", "n_good")
    return proven.groupBy("stratum").agg((F.max_by("step", F.struct(gain, "step")) / STEPS).alias("cutoff"))


FAILS_BASE = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
KEPT = "not base_failed and not coalesce(junk_share >= cutoff, false)"


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          stratum: str = "lang") -> tuple[DataFrame, DataFrame]:
    """The counts of every row with ``stratum`` and ``base_failed``, and the cut-offs learned from them."""
    counts = quality_counts(docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), F.col(text).alias("text")))
    judged = materialize(counts.drop("text").withColumn("base_failed", F.expr(FAILS_BASE)))
    known = labels.where("quality is not null").groupBy(F.col("doc_id").alias("id")).agg(
        (F.min("quality") == 1).alias("good"))
    labelled = judged.where("not base_failed").join(known, F.col("doc_id") == F.col("id"))
    strata = judged.select("stratum").distinct().count()
    return judged, cutoffs(labelled.select("stratum", "junk_share", "good"), strata)


def apply_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                stratum: str = "lang") -> DataFrame:
    """The counts and the verdict ``kept`` for every row of ``docs``.

    ``labels`` holds (doc_id, quality) with quality 1 for good documents; rows with a null there,
    and ids that ``docs`` lacks, do not matter.  ``base_failed`` marks texts with too few words or
    too much repetition.  Other texts are kept unless their junk share reaches the cut-off of
    their stratum; a null stratum counts as the empty name.  Repeated rows each get a verdict.
    """
    judged, chosen = judge(docs, labels, doc_id, text, stratum)
    return attach_groups(judged, chosen, "stratum").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.expr(KEPT).alias("kept"), "junk_share", "cutoff")


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
              stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`apply_rules` keeps, unchanged.

    Texts are counted again rather than shuffled to meet their verdicts.
    """
    _, chosen = judge(docs, labels, doc_id, text, stratum)
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"),
                       F.col(text).alias("text"))
    # The row number keeps the filter above the counts; pushed below them it would repeat them many times over.
    counts = quality_counts(rows).withColumn("base_failed", F.expr(FAILS_BASE)).withColumn(
        "_number", F.monotonically_increasing_id())
    return attach_groups(counts, chosen, "stratum").where(f"{KEPT} and _number >= 0").select("_row.*")

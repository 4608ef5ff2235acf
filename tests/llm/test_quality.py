import math
import re
from collections import Counter

from pyspark.sql import functions as F

from hotspot_analytics.llm import quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_loop(spark, odd_docs):
    loop = "a b c d e f g h i\n"
    texts = [r.text for r in odd_docs.collect()] + [loop * 3, "x " * 30, "a|b <c>\n\n a|b <c>", loop + "z " + loop + "#"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    none = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.apply_rules(docs, none).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_binomial_probability_is_exact(spark):
    rows = spark.createDataFrame([(0, 10), (3, 50), (40, 1000)], "k long, n long")
    for r in rows.withColumn("p", quality.binomial_at_most(F.col("k"), F.col("n"), 0.05)).collect():
        exact = sum(math.comb(r.n, i) * 0.05**i * 0.95**(r.n - i) for i in range(r.k + 1))
        assert abs(r.p - exact) < 1e-9


def test_cutoffs_bound_false_rejections(spark):
    rows = [("en", 0.02 + i % 10 / 100, True) for i in range(400)] + [("en", 0.5, False)] * 50 + [("fr", 0.1, True)] * 5
    found = {r.stratum: r.cutoff for r in quality.cutoffs(
        spark.createDataFrame(rows, "stratum string, junk_share double, good boolean"), 2).collect()}
    assert set(found) == {"en"} and 0.11 < found["en"] <= 0.5


def test_kept_rows_are_unchanged(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.keep_good(odd_docs, none)
    assert kept.schema == odd_docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "4", "4", "8", "None"]

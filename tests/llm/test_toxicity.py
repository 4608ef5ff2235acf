import random
import zlib

import numpy as np

from hotspot_analytics.llm import toxicity


def test_passages_equal_the_recursive_definition():
    """The best segment first, then the best ones of what is left on either side."""

    def plain(scores, at=0):
        sums = np.r_[0, np.cumsum(scores)]
        best = max(((sums[j] - sums[i], i - j, -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   default=(0,))
        if best[0] <= 0:
            return []
        start, end = -best[2], best[3]
        return plain(scores[:start], at) + [(at + start, at + end)] + plain(scores[end:], at + end)

    pick = np.random.default_rng(6)
    for _ in range(300):
        scores = pick.normal(-0.2, 1, pick.integers(0, 14))
        assert [(a, b) for a, b, _ in toxicity.passages(scores)] == plain(scores)


def test_curve_fits_evidence_of_very_different_sizes():
    pick = np.random.default_rng(1)
    toxic = pick.random(3000) < 0.1
    clean = np.where(pick.random(3000) < 0.01, pick.uniform(0, 20, 3000), pick.normal(-6, 1, 3000))
    x = np.where(toxic, pick.uniform(0, 1000, 3000), clean)
    offset, slope = toxicity.fit_curve(x, toxic.astype(float))
    predicted = offset + slope * x > 0
    assert abs(offset) < 10 and slope < 1 and predicted[toxic].mean() > 0.9 and predicted[~toxic].mean() < 0.02


def test_held_out_accuracy(spark):
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for i in range(900):
        text, toxic = pick.choices(words, k=pick.randint(10, 200)), i % 4 == 0
        if toxic:  # insults made up for the test
            text[5:5] = pick.sample(["zonk", "zilch", "zounds", "zapper"], 3)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    assert len(found) == 902 and all(0 <= r.score <= 1 for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.97


def test_odd_rows_and_no_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(odd_docs, none).collect()
    assert len(rows) == odd_docs.count() and all(r.score is not None for r in rows)

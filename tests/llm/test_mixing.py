import math

import pytest

from hotspot_analytics.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "big" if i % 10 else "small" if i % 20 else "tiny", "a b c d e f g h i") for i in range(2000)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def use(mixed):
    return {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}


def test_weights_meet_the_entropy(spark, docs):
    used = use(mixing.mix(docs, evenness=0.8, max_passes=100.0))
    shares = [n / sum(used.values()) for n in used.values()]
    assert used["big"] == 1800  # every document is used
    assert abs(-sum(p * math.log(p) for p in shares) / math.log(3) - 0.8) < 0.01


def test_repetition_limit_wins(docs):
    used = use(mixing.mix(docs, evenness=1.0, max_passes=3.0))
    assert used["big"] == 1800 and max(used["small"], used["tiny"]) in (300, 301)


def test_budget_is_met_within_a_document(docs):
    mixed = mixing.mix(docs, evenness=0.0, budget=5000)
    used = use(mixed)
    assert all(0 <= 5000 * share / 10 - used[name] <= 1 for name, share in (("big", 0.9), ("small", 0.05), ("tiny", 0.05)))


def test_blocks_hold_the_mix(docs):
    mixed = mixing.mix(docs, evenness=0.0, blocks=4)
    counts = [r["count"] for r in mixed.where("source = 'big'").groupBy("block").count().collect()]
    assert len(counts) == 4 and min(counts) > 370


def test_odd_rows(odd_docs):
    mixed = mixing.mix(odd_docs)
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in odd_docs.collect()}
    assert mixed.columns == [*odd_docs.columns, "pass", "place", "block"]
    assert mixing.mix(odd_docs.limit(0)).count() == 0

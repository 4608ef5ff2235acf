import math
import random
from collections import Counter

from hotspot_analytics.llm import language_model


def test_target_like_texts_score_lower(spark):
    pick = random.Random(2)
    words = {"sea": "ship sail wave harbour tide crew anchor storm".split(),
             "farm": "field plough cow barn harvest seed tractor hay".split()}
    rows = [(i, " ".join(pick.choices(words["sea" if i % 2 else "farm"], k=60))) for i in range(120)]
    docs = spark.createDataFrame(rows + [(120, None), (121, "")], "doc_id long, text string")
    # Half of the texts about the sea are the target; the others were never seen by it.
    target = spark.createDataFrame([(i,) for i in range(1, 120, 4)] + [(None,), (999,)], "doc_id long")
    found = {r.doc_id: r for r in language_model.score_documents(docs, target).collect()}
    assert len(found) == 122
    assert max(found[i].score for i in range(1, 120, 2)) < min(found[i].score for i in range(0, 120, 2))
    assert all(found[i].score == 0 and found[i].target_loss is None for i in (120, 121))


def test_odd_rows(spark, odd_docs):
    assert language_model.score_documents(odd_docs, odd_docs.select("doc_id")).count() == odd_docs.count()
    assert language_model.score_documents(odd_docs.limit(0), odd_docs.select("doc_id")).count() == 0


def test_losses_use_the_counts_of_every_word_and_pair(spark):
    pick = random.Random(8)
    texts = [" ".join(f"w{int(pick.paretovariate(0.3)) % 50_000}" for _ in range(400)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    target = spark.createDataFrame([(i,) for i in range(0, 150, 3)], "doc_id long")
    found = {r.doc_id: r for r in language_model.score_documents(docs, target, block_words=5000).collect()}
    words = {w for text in texts for w in text.split()}
    for i in (0, 1, 149):
        for name, model in (("target_loss", range(0, 150, 3)), ("background_loss", range(150))):
            before, after, pairs, kinds = Counter(), Counter(), Counter(), Counter()
            for j in set(model) - {i}:
                run = ["", *texts[j].split()]
                before.update(run[:-1])
                after.update(run[1:])
                pairs.update(zip(run, run[1:]))
            kinds.update(a for a, _ in pairs)
            run, loss = ["", *texts[i].split()], 0.0
            for a, b in zip(run, run[1:]):
                rest = 0.75 * kinds[a] / before[a] if before[a] else 1
                word = (after[b] + 1) / (after.total() + len(words))
                loss -= math.log(max(pairs[a, b] - 0.75, 0) / max(before[a], 1) + rest * word)
            assert math.isclose(found[i][name], loss / 400, rel_tol=1e-9)

import random

from pyspark.sql import functions as F

from hotspot_analytics.llm import components, simhash


def test_groups_equal_brute_force(spark):
    pick = random.Random(3)
    bits = [pick.getrandbits(64) for _ in range(300)]
    for i in range(250):  # chains and dense groups of close fingerprints
        near = pick.choice(bits[:20] if i % 2 else bits)
        for b in pick.sample(range(64), pick.randint(0, 5)):
            near ^= 1 << b
        bits.append(near)
    signed = [b - (b >> 63 << 64) for b in dict.fromkeys(bits)]
    links = simhash.close_pairs(spark.createDataFrame([(b,) for b in signed], "bits long"))
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    groups = {b: {b} for b in signed}
    for i, a in enumerate(signed):
        for b in signed[i + 1:]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    assert all(found.get(b, b) == min(groups[b]) for b in signed)


def test_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].fingerprint == by_id[2].fingerprint == by_id[6].fingerprint == "0" * 16
    assert {by_id[i].component_id for i in (1, 2, 6)} == {1}
    assert {by_id[i].component_id for i in (3, 4, None)} == {3}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {1, 3, 5} <= set(ids) and not {2, 4, 6, None} & set(ids)
    assert simhash.near_duplicates(odd_docs.where(F.lit(False))).count() == 0


def test_only_near_duplicates_are_dropped(spark):
    pick = random.Random(6)
    texts = [" ".join(f"w{pick.randrange(10_000)}" for _ in range(50)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (None, texts[4]), (8, texts[4]), (9, texts[5]), (10, texts[5])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept} == dict(zip(texts, (None, None, 7, 7, 8, 9)))

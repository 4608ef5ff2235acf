import hashlib
import random

from hotspot_analytics.llm import fingerprints


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(n))


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000)
    edited = text[:5000] + "inserted words" + text[5000:]
    assert fingerprints.containment(fingerprints.chunk_digests(text), fingerprints.chunk_digests(edited)) > 0.97
    assert fingerprints.containment(fingerprints.chunk_digests(text), fingerprints.chunk_digests(prose(2, 2000))) < 0.05


def test_edits_equal_a_plain_loop(spark):
    texts = {i * 7: prose(i, 5 + 13 * i) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for key, following in zip(order, order[1:] + order[:1]):
        text, third = texts[key], len(texts[key]) // 3
        edited = text[:len(text) - third] + texts[following][:third]
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[key].fingerprint == fingerprints.to_text(fingerprints.chunk_digests(text))
    assert sum(r.near_edited > r.near_next for r in found.values()) > 50


def test_odd_rows(spark, odd_docs):
    rows = fingerprints.fingerprint_edits(odd_docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert {r.fingerprint for r in rows if r.doc_id in (1, 2)} == {""}
    assert len({r.fingerprint for r in rows if r.doc_id in (3, 4, None)}) == 1
    assert fingerprints.fingerprint_edits(odd_docs.limit(0)).count() == 0

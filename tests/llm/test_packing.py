import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hotspot_analytics.llm import packing


def test_pieces_cover_every_token_once(spark, odd_docs):
    docs = odd_docs.where("doc_id != 4")  # unique ids, to find each text again
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
           for r in docs.collect()}
    pieces = packing.pack(docs, packing.read_ranks()).orderBy("sequence_id", "offset").collect()
    seen = {key: 0 for key in ids}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == seen[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        seen[p.doc_id] += p.length
    assert seen == {key: len(tokens) for key, tokens in ids.items()}
    filled = {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024
    assert packing.pack(docs.where(F.lit(False)), packing.read_ranks()).count() == 0


def test_index_ranks_like_a_plain_bm25():
    pick = np.random.default_rng(1)
    rests = [pick.integers(0, 50, pick.integers(5, 60)).astype("<u4") for _ in range(40)]
    weights, mean = pick.random(50), float(np.mean([len(r) for r in rests]))
    shard = packing.Shard(rests, weights, mean)
    shard.unused[7] = False

    def score(ids):
        slack = packing.K1 * (1 - packing.B + packing.B * len(ids) / mean)
        times = {t: int((ids == t).sum()) for t in set(rests[3].tolist())}
        return sum(weights[t] * n * (packing.K1 + 1) / (n + slack) for t, n in times.items() if n)

    ranked = shard.best(shard.terms[3]).tolist()
    assert 7 not in ranked and len(ranked) == 39
    scores = [score(rests[i]) for i in ranked]
    assert all(a >= b - 1e-9 for a, b in zip(scores, scores[1:]))


def test_a_window_is_filled_with_similar_texts():
    topics = [np.arange(100 * (i % 4), 100 * (i % 4) + 100, dtype="<u4") for i in range(16)]
    packer = packing.Packer(0, 400)
    packer.add(list(range(16)), [100] * 16, [[]] * 16, [t.tobytes() for t in topics], np.ones(400), 100.0)
    windows = {}
    for key, *_, sequence, _ in packer.pieces:
        windows.setdefault(sequence, set()).add(key % 4)
    assert [len(topics) for topics in windows.values()] == [1, 1, 1, 1]

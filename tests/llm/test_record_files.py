import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from hotspot_analytics.llm import packing, record_files


def plain_checksum(data: bytes) -> int:
    """CRC-32C bit by bit, masked."""
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ (0x82F63B78 if state & 1 else 0)
    state ^= 0xFFFFFFFF
    return ((state >> 15 | state << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums_equal_those_computed_bit_by_bit():
    pick = np.random.default_rng(5)
    parts = [pick.bytes(int(n)) for n in (0, 1, 3, 4, 63, 64, 65, 128, 1000, 5000)] + [b"123456789", b"\0" * 70]
    assert record_files.masked_checksums(parts).tolist() == [plain_checksum(part) for part in parts]
    assert plain_checksum(b"123456789") == (((0xE3069283 >> 15) | (0xE3069283 << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_damage_is_found():
    record = record_files.frame([b"some tokens"])[0]
    assert record_files.payloads_of([record]) == [b"some tokens"]
    for place in range(len(record)):
        with pytest.raises(ValueError):
            record_files.payloads_of([record[:place] + bytes([record[place] ^ 4]) + record[place + 1:]])


def test_files_hold_every_text_in_order(spark, odd_docs, tmp_path):
    index = record_files.write_records(odd_docs, packing.read_ranks(), f"file:{tmp_path}/records")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = sorted(((r.doc_id is not None, r.doc_id), r.text or "") for r in odd_docs.collect())
    want = [(key[1], np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4").tobytes()) for key, text in texts]
    rows = record_files.read_records(record_files.token_positions(index)).orderBy("start").collect()
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == want
    assert [r.start for r in rows] == [sum(len(ids) // 4 for _, ids in want[:i]) for i in range(len(want))]
    # The files alone, read one after another without the index, give the same.
    seen = []
    for name in sorted({r.file for r in rows}):
        data = open(name.removeprefix("file:"), "rb").read()
        while data:
            end = int.from_bytes(data[:8], "little") + 16
            seen.append(np.frombuffer(record_files.payloads_of([data[:end]])[0], "<u2").astype("<u4").tobytes())
            data = data[end:]
    assert seen == [ids for _, ids in want]


def test_shuffled_reads_depend_on_the_seed_alone(spark, tmp_path):
    docs = spark.range(300).selectExpr("id as doc_id", "concat('text ', id) as text")
    index = record_files.write_records(docs, packing.read_ranks(), str(tmp_path / "records"))
    orders = [[r.doc_id for r in record_files.read_records(index, seed).collect()] for seed in (1, 1, 2)]
    assert orders[0] == orders[1] != orders[2] and sorted(orders[0]) == sorted(orders[2]) == list(range(300))
    some = record_files.read_records(index.where("doc_id % 7 = 0"), 3).selectExpr("doc_id", "crc32(ids) as sum").collect()
    assert len(some) == 43
    assert record_files.write_records(docs.limit(0), packing.read_ranks(), str(tmp_path / "none")).count() == 0

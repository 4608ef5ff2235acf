"""Near-duplicate groups by SimHash fingerprints.

Each shingle's hash votes on 64 bits.  Fingerprints within a small Hamming distance are found by
the pigeonhole principle: cut into ``d + 3`` blocks, two fingerprints that differ in at most
``d`` bits agree in at least three blocks, so a join on every choice of three blocks meets all
close pairs.  The distance is then checked, and linked fingerprints form groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import materialize, shuffle_partitions
from hotspot_analytics.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
AGREEING_BLOCKS = 3
#: Votes are counted over so many shingles at a time, which bounds memory for very long texts.
VOTES_AT_ONCE = 65_536
#: Runs of one block key up to this length are compared pair by pair.
SHORT_RUN = 8


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 without words.

    A-Z count as a-z; words are runs of anything but ASCII white space; a text with fewer words
    than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(HASH_SEED)), ">u8", n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + VOTES_AT_ONCE].view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes())


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS, row_key: str | None = None) -> DataFrame:
    """(doc_id, bits) for every row, ``bits`` the fingerprint as a signed 64-bit number.

    A text column named by ``row_key`` is kept.
    """
    kept = [row_key] if row_key else []

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t or "", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]],
                                             names=["doc_id", "bits", *kept])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), *kept).mapInArrow(
        work, ", ".join(["doc_id long, bits long", *(f"{name} string" for name in kept)]))


def block_keys(bits: Column, max_distance: int) -> Column:
    """An array with one key for each choice of blocks; close fingerprints share one at least."""
    count = max_distance + AGREEING_BLOCKS
    ends = [64 * i // count for i in range(count + 1)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(ends, ends[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, AGREEING_BLOCKS)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), bits.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def _run_links(run: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among fingerprints of one key, fewer than there are.

    A search from each fingerprint takes its close ones out of the rest, so a dense group of
    copies is gone after one comparison and no pair is listed twice.
    """
    links, rest = [], run
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= max_distance
            if near.any():
                found = rest[near]
                links.append((np.full(len(found), one), found))
                reached.extend(found)
                rest = rest[~near]
    return links


def _links(keys: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    links = [link for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN])
             for link in _run_links(bits[start:start + size], max_distance)]
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for step in range(1, SHORT_RUN):
        near = (keys[step:] == keys[:-step]) & short[step:]
        if not near.any():
            break
        near &= np.bitwise_count(bits[step:] ^ bits[:-step]) <= max_distance
        links.append((bits[:-step][near], bits[step:][near]))
    if not links:
        return bits[:0], bits[:0]
    return tuple(np.concatenate(side) for side in zip(*links))


def close_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``bits``) within ``max_distance`` bits.

    They connect exactly the fingerprints that all close pairs connect.  Rows with one block key
    meet in one task as eight bytes each.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in _links(keys, bits, max_distance)], names=["a", "b"])

        waiting: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append([batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)])
            if waiting[-1][0][-1] == waiting[0][0][0]:
                continue  # still the first key: wait for its end
            keys, bits = (np.concatenate(side) for side in zip(*waiting))
            end = int(np.searchsorted(keys, keys[-1]))
            yield linked(keys[:end], bits[:end])
            waiting = [[keys[end:], bits[end:]]]
        if waiting:
            keys, bits = (np.concatenate(side) for side in zip(*waiting))
            yield linked(keys, bits)

    keyed = distinct.select(F.explode(block_keys(F.col("bits"), max_distance)).alias("key"), "bits")
    return (keyed.repartition(shuffle_partitions(distinct.sparkSession), "key").sortWithinPartitions("key")
            .mapInArrow(work, "a long, b long"))


def linked_fingerprints(marked: DataFrame, least: Column, max_distance: int) -> DataFrame:
    """(bits, least, root) for each distinct fingerprint; those of one group share a root."""
    distinct = materialize(marked.groupBy("bits").agg(F.min(least).alias("least")))
    roots = connected_components(close_pairs(distinct.select("bits"), max_distance))
    return distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked; a group is
    named after its smallest ``doc_id``.  Texts that are null, empty or without words have
    fingerprint zero and are linked like any other.  Repeated rows each give a row; rows with a
    null id are grouped too but never name a group, unless all ids in it are null.
    """
    marked = materialize(fingerprints(docs, doc_id, text, shingle_words))
    placed = linked_fingerprints(marked, F.col("doc_id"), max_distance)
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(groups, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` from each group of near duplicates: one with the smallest id.

    Rows with a null id stay only if their whole group has none.  Different texts that share an id,
    or have none, are told apart by the texts themselves.
    """
    # Rows alike in id and text are in one group, so one of them can stand for all.
    keyed = docs.withColumn("_row", F.sha2(F.concat_ws(" ", F.coalesce(F.col(doc_id).cast("string"), F.lit("")),
                                                       F.coalesce(F.col(text), F.lit(""))), 256))
    marked = materialize(fingerprints(keyed, doc_id, text, shingle_words, "_row"))
    rank = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")
    first = linked_fingerprints(marked, rank, max_distance).groupBy("root").agg(F.min("least").alias("least"))
    return keyed.dropDuplicates(["_row"]).join(first.select("least._row"), "_row", "left_semi").select(docs.columns)

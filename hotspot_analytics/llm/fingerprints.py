"""Content-defined chunk fingerprints.

A gear hash rolls over the UTF-8 bytes of a text and cuts it where the hash has a pattern of
zero bits, so an insertion moves the cuts next to it and no others.  Chunking is normalised:
the pattern is strict before the usual chunk size and loose after it, which keeps sizes close
together.  A text's fingerprint is the sorted set of its chunks' digests with their lengths;
two fingerprints are compared by the share of one text's length whose chunks the other has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import shuffle_partitions

MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 12, 32, 128
STRICT_BITS, LOOSE_BITS = 6, 4
GEAR = np.random.Generator(np.random.PCG64(2024)).integers(0, 2**32, 256, dtype=np.uint32)

SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def gear_hashes(data: bytes) -> np.ndarray:
    """The 32-bit gear hash of the 16 bytes that end at each position."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):
        moved = h[:-shift] << np.uint32(shift)
        h[shift:] += moved
    return h


def chunk_digests(text: str) -> set[bytes]:
    """The text's chunks, each as four bytes of digest and one of length; none for ''."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return set()
    hashes = gear_hashes(data)
    places = np.flatnonzero(hashes >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = (hashes[places] >> np.uint32(32 - STRICT_BITS) == 0).tolist()
    chunks, start = set(), 0

    def cut(end: int) -> None:
        nonlocal start
        piece = data[start:end]
        chunks.add(xxhash.xxh32_digest(piece) + bytes((end - start,)))
        start = end

    for end, strictly in zip((places + 1).tolist(), strict):
        while end - start > MAX_CHUNK:
            cut(start + MAX_CHUNK)
        size = end - start
        if size >= USUAL_CHUNK or strictly and size >= MIN_CHUNK:
            cut(end)
    while len(data) > start:
        cut(min(len(data), start + MAX_CHUNK))
    return chunks


def to_text(chunks: set[bytes]) -> str:
    return b"".join(sorted(chunks)).hex()


def containment(one: set[bytes], other: set[bytes]) -> float:
    """The share of ``one``'s chunk length that ``other`` has too; 1 for two empty texts."""
    if not one:
        return 0.0 if other else 1.0
    return sum(c[4] for c in one & other) / sum(c[4] for c in one)


def in_order_with_successors(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, text, edge) in partitions where each row's successor is the row after it.

    The order is descending ``doc_id`` (nulls last; equal ids by descending text).  Ids are cut
    into ranges of about equal row counts, one for each shuffle partition.  A range ends with an
    ``edge`` row: a copy of the first row of the next range, or of the first range after the last.
    Texts are shuffled once, and a table of one row per range tells where the copies go.
    """
    n = shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    finite = rows.where("doc_id is not null").select(F.col("doc_id").cast("double").alias("place"))
    bounds = finite.approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0))
    rows = rows.select("doc_id", "text", F.col("range").cast("int").alias("range"))
    first = rows.groupBy("range").agg(F.max(F.struct("doc_id", "text")).alias("row"))
    upward = Window.orderBy("range")
    whole = upward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = first.select(
        "row.doc_id", "row.text",
        F.coalesce(F.lead("range").over(upward), F.min("range").over(whole)).alias("range"),
        F.lit(True).alias("edge"))
    both = rows.withColumn("edge", F.lit(False)).unionByName(edges)
    return (both.repartitionById(n, "range")
            .sortWithinPartitions("range", "edge", F.desc_nulls_last("doc_id"), F.desc("text"))
            .select("doc_id", "text", "edge"))


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and the same text with its last third replaced.

    The last ``floor(n_chars / 3)`` code points give way to as many from the start of the next
    document in descending ``doc_id``; the last document is followed by the first.  ``near_edited``
    and ``near_next`` say which share of the text its edited form and the next document hold.

    A null text counts as empty and has the fingerprint ''.  Two empty texts are 1.0 alike, an
    empty and another text 0.0.  Repeated rows each give a row.  An empty table gives none.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out: list[list] = [[] for _ in range(7)]
            for key, body, edge in zip(*(batch.column(i).to_pylist() for i in range(3))):
                chunks = chunk_digests(body)
                if last is not None:
                    before, old, old_chunks = last
                    third = len(old) // 3
                    edited = old[:len(old) - third] + body[:third]
                    edited_chunks = chunk_digests(edited)
                    row = (before, len(old), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                           to_text(old_chunks), to_text(edited_chunks),
                           containment(old_chunks, edited_chunks), containment(old_chunks, chunks))
                    for column, value in zip(out, row):
                        column.append(value)
                last = None if edge else (key, body, chunks)
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)

    return in_order_with_successors(docs, doc_id, text).mapInArrow(work, SCHEMA)

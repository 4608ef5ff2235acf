"""Token sequences in length-delimited binary files, with an index for reading them in any order.

A record is the size of its payload in bytes (8 bytes), the masked CRC-32C of these 8 bytes, the
payload, and the masked CRC-32C of the payload; all numbers are little-endian.  Readers of this
common framing need no index.  The payload holds token ids of two bytes each if the vocabulary
allows, else of four.  The index is a table with one row for each record.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import shuffle_partitions
from hotspot_analytics.llm.packing import END_OF_DOCUMENT, encoder

INDEX = "doc_id long, part int, file string, offset long, size long, token_bytes int, first_token long, n_tokens long"
#: Bytes before and after a payload.
HEAD, TAIL = 12, 4
#: Neighbouring records are read together up to so many bytes.
READ_BYTES = 32 << 20
#: Castagnoli's polynomial with its bits reversed, and what a checksum is masked with.
POLYNOMIAL, MASK = 0x82F63B78, 0xA282EAD8
#: Checksums are computed side by side for lanes of so many bytes.
LANE = 64


def _apply(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    return tables[0][state & 255] ^ tables[1][state >> 8 & 255] ^ tables[2][state >> 16 & 255] ^ tables[3][state >> 24]


@lru_cache(maxsize=1)
def zero_bytes() -> list[np.ndarray]:
    """What 1, 2, 4, ... zero bytes make of a checksum, as tables for each of its four bytes."""
    state = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8):
        state = state >> 1 ^ np.where(state & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    steps = [state]
    while len(steps) < 40:
        steps.append(_apply(steps[-1], steps[-1]))
    return steps


def _advance(state: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Each checksum after its number of zero bytes."""
    for i, step in enumerate(zero_bytes()[:int(zeros.max(initial=0)).bit_length()]):
        some = np.flatnonzero(zeros >> i & 1)
        state[some] = _apply(step, state[some])
    return state


def masked_checksums(parts: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each byte string.

    Strings are cut into lanes, filled up with leading zeros, which change nothing.  Lanes are
    worked through side by side, moved to their distance from the end, and added up.
    """
    if not parts:
        return np.array([], np.uint32)
    sizes = np.array([len(part) for part in parts])
    lanes = np.maximum(-(-sizes // LANE), 1)
    ends = np.cumsum(lanes)
    data = np.zeros(ends[-1] * LANE, np.uint8)
    for end, part in zip((ends * LANE).tolist(), parts):
        data[end - len(part):end] = np.frombuffer(part, np.uint8)
    state = np.zeros(ends[-1], np.uint32)
    for word in np.ascontiguousarray(data.view("<u4").reshape(-1, LANE // 4).T):
        state = _apply(zero_bytes()[2], state ^ word)
    after = np.repeat(ends, lanes) - np.arange(ends[-1]) - 1
    found = np.bitwise_xor.reduceat(_advance(state, after * LANE), ends - lanes)
    found = ~(found ^ _advance(np.full(len(parts), 0xFFFFFFFF, np.uint32), sizes))
    return (found >> 15 | found << 17) + np.uint32(MASK)


def frame(payloads: list[bytes]) -> list[bytes]:
    """Each payload as a record."""
    sizes = [len(payload).to_bytes(8, "little") for payload in payloads]
    heads, tails = (masked_checksums(part).astype("<u4") for part in (sizes, payloads))
    return [b"".join((size, head.tobytes(), payload, tail.tobytes()))
            for size, head, payload, tail in zip(sizes, heads, payloads, tails)]


def payloads_of(records: list[bytes]) -> list[bytes]:
    """The payloads of some records; a record whose sizes or checksums disagree is an error."""
    payloads = [record[HEAD:-TAIL] for record in records]
    if frame(payloads) != records:
        raise ValueError("a record is damaged: its size or a checksum does not match")
    return payloads


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given by address or local path, and its path there."""
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def write_records(docs: DataFrame, ranks: bytes, folder: str) -> DataFrame:
    """Write the tokens of every text of ``docs`` (doc_id, text, ...) below ``folder`` and return their index.

    Records are in ascending ``doc_id`` order, null first, from file to file and within each; files
    count up by ``part``.  A null text counts as empty; every sequence ends with id 0.  Repeated rows and
    ids each give a record, and a table without rows only an empty index.  ``first_token`` counts the tokens
    before a record in its file.

    Executors must reach ``folder`` by the same address.  A task that is run again writes a new
    file, and the index names only the files of those that ended well.
    """
    spark = docs.sparkSession
    shared, token_bytes = spark.sparkContext.broadcast(ranks), 2 if ranks.count(b"\n") < 1 << 16 else 4

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = encoder(shared.value), TaskContext.get().partitionId()
        name, file, offset, tokens = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.records", None, 0, 0
        try:
            for batch in batches:
                if file is None and batch.num_rows:
                    system, path = open_folder(name)
                    file = system.open_output_stream(path)
                payloads = [np.array([*encoding.encode_ordinary(text or ""), END_OF_DOCUMENT], f"<u{token_bytes}").tobytes()
                            for text in batch.column(1).to_pylist()]
                records = frame(payloads)
                sizes = np.array([len(record) for record in records], np.int64)
                counts = (sizes - HEAD - TAIL) // token_bytes
                for record in records:
                    file.write(record)
                rows = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([part] * rows, pa.int32()), pa.array([name] * rows, pa.string()),
                     pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([token_bytes] * rows, pa.int32()),
                     pa.array(tokens + np.cumsum(counts) - counts), pa.array(counts)],
                    names=[column.split()[0] for column in INDEX.split(", ")])
                offset, tokens = offset + int(sizes.sum()), tokens + int(counts.sum())
        finally:
            if file is not None:
                file.close()

    system, path = open_folder(folder)
    system.create_dir(path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Ids may repeat: their texts, and then the rows' places, say how they are dealt.
    rows = rows.withColumn("_text", F.xxhash64("text")).withColumn("_place", F.monotonically_increasing_id())
    order = ["doc_id", "_text", "_place"]
    written = rows.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order).select("doc_id", "text")
    written.mapInArrow(work, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, seed: int | None = None) -> DataFrame:
    """The index's rows with ``ids``: the record's tokens as unsigned 32-bit little-endian numbers.

    With a ``seed`` records come in a random order that the seed decides, over all files; without
    one each file is read from front to back.  Any part of an index can be read.
    """
    names, parts = index.columns, shuffle_partitions(index.sparkSession)
    if seed is None:
        order, dealt = ["file", "offset"], index.repartition(parts, "file")
    else:
        index = index.withColumn("_order", F.xxhash64(F.lit(seed), "file", "offset"))
        order, dealt = ["_order"], index.repartitionByRange(parts, "_order")

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[str, pa.NativeFile] = {}

        def read(name: str, start: int, size: int) -> bytes:
            if name not in files:
                if len(files) >= 64:
                    files.pop(next(iter(files))).close()
                system, path = open_folder(name)
                files[name] = system.open_input_file(path)
            return files[name].read_at(size, start)

        for batch in batches:
            rows = list(zip(*(batch.column(name).to_pylist() for name in ("file", "offset", "size", "token_bytes"))))
            first, at, records, held = 0, 0, [], 0
            while at < len(rows):
                name, start, size, _ = rows[at]
                to = at + 1
                while to < len(rows) and rows[to][:2] == (name, start + size) and size < READ_BYTES:
                    size, to = size + rows[to][2], to + 1
                data = read(name, start, size)
                records += [data[row[1] - start:row[1] - start + row[2]] for row in rows[at:to]]
                at, held = to, held + size
                if held >= READ_BYTES or at == len(rows):
                    ids = [np.frombuffer(payload, f"<u{row[3]}").astype("<u4").tobytes()
                           for payload, row in zip(payloads_of(records), rows[first:at])]
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, at - first).columns, pa.array(ids, pa.binary())],
                                                     names=[*names, "ids"])
                    first, records, held = at, [], 0

    schema = index.select(names).schema.add("ids", "binary")
    return dealt.sortWithinPartitions(*order).select(names).mapInArrow(work, schema)


def token_positions(index: DataFrame) -> DataFrame:
    """The index with ``start``: the tokens of all records before this one, over all files.

    Only one total for each file meets in one place.
    """
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return index.join(totals.select("part", F.coalesce(before, F.lit(0)).alias("before")), "part").withColumn(
        "start", F.col("before") + F.col("first_token")).drop("before")

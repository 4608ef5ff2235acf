"""Training sequences filled with lexically similar documents.

Documents become token ids.  Whole windows of a long document are sequences of their own; what
remains of each document is a *rest*, and rests share windows.  Rests are dealt into shards by
their most telling token, so that similar ones meet, and each shard has a BM25 inverted index
over token ids.  A seed's window is filled with its best unused neighbours in the index, the
last one cut to fit, and what was cut off is the next seed.  Only a task's last window is padded.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import materialize, shuffle_partitions

WINDOW = 1024
END_OF_DOCUMENT = 0
#: BM25's usual saturation and length parameters.
K1, B = 1.2, 0.75
#: Rests in one index.
SHARD_ROWS = 1024
#: How the byte-level vocabulary splits text before merging; runs are taken whole, without stepping back.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a file of ``<base64 token> <rank>`` lines; it knows no special tokens.

    A worker process keeps it from task to task.
    """
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file ``byte_bpe_50k.tiktoken`` of ``folder`` (default: the setting TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """(doc_id, doc_tokens, whole, rest): checksums of whole windows, and the ids after them."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(shared.value)
        for batch in batches:
            sizes, sums, rests = [], [], []
            for text in batch.column(1).to_pylist():
                ids = np.array([*encoding.encode_ordinary(text or ""), END_OF_DOCUMENT], "<u4")
                whole = len(ids) // window * window
                sizes.append(len(ids))
                sums.append([zlib.crc32(ids[i:i + window]) for i in range(0, whole, window)])
                rests.append(ids[whole:].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64())),
                 pa.array(rests, pa.binary())], names=["doc_id", "doc_tokens", "whole", "rest"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        work, "doc_id long, doc_tokens long, whole array<long>, rest binary")


def token_weights(tokens: DataFrame) -> tuple[np.ndarray, float]:
    """Each token's inverse document frequency over all rests, and the mean length of a rest.

    One number for each token of the vocabulary reaches the driver, whatever the corpus size.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows, length = np.zeros(1, np.int64), 0, 0
        for batch in batches:
            for rest in batch.column(0).to_pylist():
                ids = np.unique(np.frombuffer(rest, "<u4"))
                if len(ids):
                    if ids[-1] >= len(found):
                        found = np.concatenate([found, np.zeros(ids[-1] + 1 - len(found), np.int64)])
                    found[ids] += 1
                rows, length = rows + 1, length + len(rest) // 4
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-2, -1, seen]), pa.array(np.r_[rows, length, found[seen]])], names=["token", "n"])

    sums = {r.token: r.n for r in tokens.select("rest").mapInArrow(count, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).collect()}
    rows, length = sums.pop(-2, 0), sums.pop(-1, 0)
    weights = np.full(max(sums, default=0) + 1, np.log(rows + 1.0))
    for token, n in sums.items():
        weights[token] = np.log1p((rows - n + 0.5) / (n + 0.5))
    return weights, length / max(rows, 1)


class Shard:
    """A BM25 inverted index over some rests; ``best`` ranks its unused ones for a seed."""

    def __init__(self, rests: list[np.ndarray], weights: np.ndarray, mean_length: float) -> None:
        terms = [np.unique(ids, return_counts=True) for ids in rests]
        sizes = np.array([len(t) for t, _ in terms])
        row = np.repeat(np.arange(len(rests)), sizes)
        term, times = (np.concatenate([t[i] for t in terms]) for i in range(2))
        slack = K1 * (1 - B + B * np.array([len(ids) for ids in rests]) / mean_length)
        order = np.argsort(term, kind="stable")
        self.rows = row[order]
        self.scores = (weights[term] * times * (K1 + 1) / (times + slack[row]))[order]
        self.terms = [t for t, _ in terms]
        self.starts = np.r_[0, np.cumsum(np.bincount(term, minlength=len(weights)))]
        self.unused = np.ones(len(rests), bool)

    def best(self, terms: np.ndarray) -> np.ndarray:
        """The unused rows by falling score."""
        starts, ends = self.starts[terms], self.starts[terms + 1]
        sizes = ends - starts
        at = np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.rows[at], self.scores[at], len(self.unused))
        free = np.flatnonzero(self.unused)
        return free[np.argsort(-scores[free], kind="stable")]


class Packer:
    """Writes the pieces of one task; its last window stays open from shard to shard.

    Whole windows have odd sequence numbers, shared windows even ones.
    """

    def __init__(self, number: int, window: int) -> None:
        self.shared, self.alone, self.window, self.room = number, number + 1, window, window
        self.pieces: list[tuple] = []
        self.terms = np.empty(0, np.int64)

    def place(self, key: int, start: int, ids: np.ndarray, size: int) -> None:
        self.pieces.append((key, start, len(ids), zlib.crc32(ids), size, self.shared, self.window - self.room))
        self.room -= len(ids)
        if not self.room:
            self.shared, self.room = self.shared + 2, self.window

    def add(self, keys: list, sizes: list[int], wholes: list[list[int]], rests: list[bytes],
            weights: np.ndarray, mean_length: float) -> None:
        """Place one shard's documents."""
        for key, size, whole in zip(keys, sizes, wholes):
            for i, checksum in enumerate(whole):
                self.pieces.append((key, i * self.window, self.window, checksum, size, self.alone, 0))
                self.alone += 2
        left = [np.frombuffer(rest, "<u4") for rest in rests]
        shard = Shard(left, weights, mean_length)
        shard.unused &= np.array([len(ids) > 0 for ids in left])
        seed = 0
        while shard.unused.any():
            if self.room == self.window:
                if not shard.unused[seed]:
                    seed = int(shard.unused.argmax())
                self.terms, ranked = shard.terms[seed], [seed]
            else:
                ranked = shard.best(self.terms)
            for row in ranked:
                ids = left[row][:self.room]
                self.place(keys[row], sizes[row] - len(left[row]), ids, sizes[row])
                left[row] = left[row][len(ids):]
                shard.unused[row] = len(left[row]) > 0
                if self.room == self.window:
                    seed = int(row)  # what was cut off begins the next window
                    break

    def flush(self) -> pa.RecordBatch:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        columns = list(zip(*self.pieces)) or [()] * len(names)
        self.pieces = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def pack(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text, ...) into sequences of at most ``window`` tokens.

    A row's tokens are its text's ids and one final id 0.  The result has a row for each piece:
    its place in the document (``start``, ``length``), a checksum of its ids, the document's token
    count, and its place (``offset``) in the sequence ``sequence_id``.  Every token lies in exactly
    one piece.  A null or empty text is the final id alone.  Repeated rows are packed each.
    """
    tokens = materialize(tokenize(docs, ranks, window))
    weights, mean_length = token_weights(tokens)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def telling(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the token that tells most about each rest; -1 without one."""
        for batch in batches:
            found = []
            for rest in batch.column(3).to_pylist():
                ids, times = np.unique(np.frombuffer(rest, "<u4"), return_counts=True)
                gain = shared.value[ids] * times / (times + K1)
                found.append(int(ids[gain.argmax()]) if len(ids) else -1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())],
                                             names=[*batch.schema.names, "topic"])

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD_ROWS):
                rows = batch.slice(first, SHARD_ROWS)
                packer.add(*(rows.column(i).to_pylist() for i in range(4)), shared.value, mean_length)
                yield packer.flush()

    dealt = tokens.mapInArrow(telling, "doc_id long, doc_tokens long, whole array<long>, rest binary, topic long")
    return (dealt.repartitionByRange(shuffle_partitions(docs.sparkSession), "topic", "doc_id")
            .sortWithinPartitions("topic", "doc_id").mapInArrow(fill, SCHEMA))

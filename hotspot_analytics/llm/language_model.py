"""Cross-entropy difference between a target and a background language model.

Both models are interpolated word-pair models with absolute discounting over all words and pairs of
the corpus.  They differ only in their counts: the background's come from all documents, the
target's from trusted ones.  A document's score is the mean over its words of the target's loss
minus the background's; the lower it is, the more the document reads like the target.

The counts are never gathered.  Documents are numbered in blocks of bounded size, kept as files.  A
block sends a hash and the counts of each of its distinct pairs, packed into one cell for each range
of hashes; a task adds up a range and returns what the other blocks have, in the order sent, without
keys.  Counts of single words travel the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import materialize, shuffle_partitions
from hotspot_analytics.llm.record_files import open_folder
from hotspot_analytics.session import fresh_path

DISCOUNT = 0.75
#: A block ends with the text that brings it to so many words.
BLOCK_WORDS = 1 << 20
#: The number of the start of a text; those of words are greater.
START = 0
#: Distinct pairs of all blocks that one task adds up, about.
RANGE_PAIRS = 1 << 22
CELL = "block string, part int, data binary"
SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double"


class WordNumbers(dict):
    """64-bit numbers of words, by hash."""

    def __missing__(self, word: str) -> int:
        number = self[word] = max(xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")), START + 1)
        return number


def pack(*columns: np.ndarray) -> bytes:
    """Equally long arrays of numbers from 0 on, compressed.  The n-th bytes of all numbers lie side by side."""
    planes = np.stack([column.astype("<u8").view(np.uint8).reshape(-1, 8).T for column in columns])
    return len(columns[0]).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The arrays of :func:`pack`, as rows."""
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros((columns, 0), np.int64)
    planes = pa.decompress(data[8:], decompressed_size=size * 8 * columns, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(columns, 8, size).transpose(0, 2, 1)).view("<u8")[:, :, 0].astype(np.int64)


def _cells(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int32(), pa.binary()))],
                                      names=["block", "part", "data"])


def blocks(docs: DataFrame, folder: str, size: int = BLOCK_WORDS) -> DataFrame:
    """Write rows (doc_id, text) as blocks below ``folder``; returns (block, words, doc_ids): each one's file and size.

    A file holds the sorted numbers of the block's words, and its texts as places in them.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            words, ids, times = np.unique(np.concatenate([np.arange(START + 1, dtype=np.uint64), *texts]), return_inverse=True,
                                          return_counts=True)
            # Frequent words get small numbers in the file, which take less room.
            rank = np.argsort(-times, kind="stable")
            place = np.empty_like(rank)
            place[rank] = np.arange(len(rank))
            name = f"{folder}/{uuid.uuid4().hex}.block"
            parts = pack(words, rank), pack(place[ids[START + 1:]]), pack(np.array([len(t) - 1 for t in texts]))
            system, path = open_folder(name)
            with system.open_output_stream(path) as file:
                for part in parts:
                    file.write(len(part).to_bytes(8, "little") + part)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(ids)]), pa.array([keys], pa.list_(pa.int64()))],
                                              names=["block", "words", "doc_ids"])

        numbers, keys, texts, held = WordNumbers(), [], [], 0
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = (text or "").lower().split()
                texts.append(np.fromiter(chain((START,), map(numbers.__getitem__, words)), np.uint64, len(words) + 1))
                keys.append(key)
                held += len(words) + 1
                if held >= size:
                    yield block()
                    numbers, keys, texts, held = WordNumbers(), [], [], 0
        if texts:
            yield block()

    system, path = open_folder(folder)
    system.create_dir(path)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "block string, words long, doc_ids array<long>")


def trusted_places(numbered: DataFrame, target_ids: DataFrame) -> DataFrame:
    """For every block a cell of part -2 with its documents, and whether each is trusted.

    Only ids are joined, so texts stay where they are.
    """
    trusted = target_ids.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    found = numbered.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).join(trusted, "doc_id").groupBy("block").agg(
        F.collect_list("place").alias("places"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, keys, places in zip(*(column.to_pylist() for column in batch.columns)):
                yes = np.zeros(len(keys), np.int64)
                yes[places or []] = 1
                rows.append((name, -2, pack(np.array([key or 0 for key in keys], np.int64), np.array([key is not None for key in keys]), yes)))
            yield _cells(rows)

    return numbered.select("block", "doc_ids").join(found, "block", "left").mapInArrow(work, CELL)


class Block:
    """The distinct word pairs of a block's texts, and how often each occurs: in all of them, in the trusted ones.

    A pair's key holds the places of its two words.  ``pairs`` and ``counts`` are in the order of ``hashes``.
    """

    def __init__(self, name: str, docs: bytes) -> None:
        system, path = open_folder(name)
        with system.open_input_file(path) as file:
            words, ids, sizes = (unpack(file.read(int.from_bytes(file.read(8), "little")), n) for n in (2, 1, 1))
        keys, known, trusted = unpack(docs, 3)
        self.words = words[0].view(np.uint64)
        self.doc_ids = pa.array(keys, mask=known == 0)
        self.trusted, self.sizes, places = trusted == 1, sizes[0], words[1][ids[0]]
        inside = places[1:] != START
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        pairs, pair = np.unique((places[:-1] << 32 | places[1:])[inside], return_inverse=True)
        hashes = self._hashes(pairs)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.pairs = hashes[order], pairs[order]
        self.pair = np.empty_like(order)
        self.pair[order] = np.arange(len(order))
        self.pair = self.pair[pair]
        self.counts = np.array([np.bincount(self.pair, minlength=len(pairs)),
                                np.bincount(self.pair[self.trusted[self.doc]], minlength=len(pairs))], np.int64)

    def _hashes(self, pairs: np.ndarray) -> np.ndarray:
        """56 bits for each pair of words."""
        mixed = self.words[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) + self.words[pairs & 0xFFFFFFFF]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
        return (mixed >> np.uint64(8)).astype(np.int64)

    def word_hashes(self) -> np.ndarray:
        """56 bits for each word, ascending like the words."""
        return np.where(self.words <= START, self.words, np.maximum(self.words >> np.uint64(8), START + 1)).astype(np.int64)

    def by_word(self, which: int, chosen: np.ndarray) -> np.ndarray:
        """``chosen``, a number for each pair, summed for each word as a pair's first (0) or second (1) one."""
        word = self.pairs & 0xFFFFFFFF if which else self.pairs >> 32
        return np.bincount(word, chosen, len(self.words)).astype(np.int64)


def dealt(name: str, hashes: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Ascending hashes of 56 bits with their counts, as a cell for each range of hashes."""
    cuts = np.searchsorted((hashes >> 24) * parts >> 32, np.arange(parts + 1)).tolist()
    return _cells([(name, i, pack(np.diff(hashes[a:b], prepend=0), *counts[:, a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a])


def added_up(cells: DataFrame, columns: int, parts: int, own: int) -> DataFrame:
    """For each cell of :func:`dealt`, the counts of all blocks, and 1 if no block before it has the hash.

    With ``own`` 0 the cell's own counts are left out of its sums: most are then 0, which takes little room.

    A row without a block holds the number of different hashes in the range, and the sums of the first two
    counts.  Blocks go by name, so a task that is run again returns the same.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for name, part, data in zip(*(column.to_pylist() for column in batch.columns)):
                held.setdefault(part, []).append((name, data))
        for part, rows in held.items():
            rows.sort()
            found = [unpack(data, columns + 1) for _, data in rows]
            ends = np.cumsum([f.shape[1] for f in found])[:-1]
            hashes, counts = np.concatenate([np.cumsum(f[0]) for f in found]), np.concatenate([f[1:] for f in found], axis=1)
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            sums = [np.bincount(which, c, len(first)).astype(np.int64) for c in counts]
            new = np.zeros(len(hashes), np.int64)
            new[first] = 1
            others = np.array([*(total[which] - (1 - own) * count for total, count in zip(sums, counts)), new])
            yield _cells([(name, part, pack(*back)) for (name, _), back in zip(rows, np.split(others, ends, axis=1))])
            yield _cells([(None, part, pack(np.array([(sums[0] > 0).sum(), sums[0].sum(), sums[1].sum()])))])

    return cells.repartitionById(parts, "part").mapInArrow(work, CELL)


def losses(block: Block, counts: np.ndarray, first: np.ndarray, second: np.ndarray, kinds: np.ndarray, total: int,
           vocabulary: int, seen: np.ndarray) -> np.ndarray:
    """The mean loss of each text of a block under one model; NaN without words.

    ``counts`` belong to the block's pairs; ``first`` and ``second`` (uses as a pair's first and second word) and
    ``kinds`` (different followers) to its words.  Of texts that the model has ``seen`` the text's own
    counts are taken out first, so that no text is known by heart.
    """
    size = len(block.words)
    uses, times = np.unique(block.doc * len(block.pairs) + block.pair, return_counts=True)
    doc, pair = uses // len(block.pairs), uses % len(block.pairs)
    before, after = block.pairs[pair] >> 32, block.pairs[pair] & 0xFFFFFFFF
    own = times * seen[doc]

    def own_sum(words: np.ndarray, values: np.ndarray) -> np.ndarray:
        _, which = np.unique(doc * size + words, return_inverse=True)
        return np.bincount(which, values)[which]

    known, left = np.maximum(counts[pair] - DISCOUNT, 0), np.maximum(counts[pair] - own - DISCOUNT, 0)
    follows = np.maximum(first[before] - own_sum(before, own), 1)
    # What the pairs leave over goes to the second word's own share.
    kept = first[before] - DISCOUNT * kinds[before] - own_sum(before, known - left)
    word = (np.maximum(second[after] - own_sum(after, own), 0) + 1) / (total - (block.sizes * seen)[doc] + vocabulary)
    each = -np.log(np.minimum(left / follows + np.clip(1 - kept / follows, 1e-3, 1) * word, 1))
    with np.errstate(invalid="ignore"):
        return np.bincount(doc, each * times, len(block.sizes)) / block.sizes


def _joined(cells: dict[int, bytes], columns: int) -> np.ndarray:
    """The cells of a block, range by range, as one."""
    parts = [unpack(cells[part], columns) for part in sorted(cells) if part >= 0]
    return np.concatenate([np.zeros((columns, 0), np.int64), *parts], axis=1)


def score_documents(docs: DataFrame, target_ids: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, score) for every row of ``docs`` (doc_id, text, ...).

    ``target_ids`` (doc_id) names the trusted documents; nulls, repeats and unknown ids in it do
    not matter.  Texts without words, null ones included, have no loss and the score 0.
    """
    spark = docs.sparkSession
    numbered = materialize(blocks(docs, fresh_path(spark, "blocks"), block_words))
    whole = materialize(trusted_places(numbered, target_ids))
    n_blocks, words = numbered.agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    parts = int(max(shuffle_partitions(spark), words // RANGE_PAIRS))

    def send_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, documents in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                block = Block(name, documents)
                yield dealt(name, block.hashes, block.counts, parts)

    def send_words(key: tuple, cells: pa.Table) -> pa.Table:
        """The uses and followers of the block's words; what others have of its pairs goes along as part -1."""
        parts_of = dict(zip(cells.column("part").to_pylist(), cells.column("data").to_pylist()))
        block, others = Block(key[0].as_py(), parts_of[-2]), _joined(parts_of, 3)
        # A pair counts as a follower once, in the first block that has it.
        kinds = [block.by_word(0, (others[2] == 1) & (block.counts[i] + others[i] > 0)) for i in range(2)]
        uses = [block.by_word(which, block.counts[i]) for which in (1, 0) for i in range(2)]
        return pa.Table.from_batches([dealt(key[0].as_py(), block.word_hashes(), np.array(uses + kinds), parts),
                                      _cells([(key[0].as_py(), -1, pack(*others[:2]))])])

    pairs = added_up(whole.repartition(max(n_blocks, 1)).mapInArrow(send_pairs, CELL), 2, parts, 0)
    sent = materialize(pairs.where("block is not null").unionByName(whole).groupBy("block").applyInArrow(send_words, CELL))
    back = materialize(added_up(sent.where("part >= 0"), 6, parts, 1))
    sums = [unpack(row.data, 1)[0] for row in back.where("block is null").select("data").collect()]
    vocabulary, *totals = np.sum(sums, axis=0).tolist() if sums else (0, 0, 0)

    def score(key: tuple, cells: pa.Table) -> pa.Table:
        parts_of = dict(zip(cells.column("part").to_pylist(), cells.column("data").to_pylist()))
        block = Block(key[0].as_py(), parts_of[-2])
        found = [np.full(len(block.sizes), np.nan)] * 2
        if len(block.pairs):
            counts, words = block.counts + unpack(parts_of[-1], 2), _joined(parts_of, 7)
            second, first, kinds = (words[at:at + 2] for at in (0, 2, 4))
            found = [losses(block, counts[i], first[i], second[i], kinds[i], totals[i], vocabulary, seen)
                     for i, seen in ((1, block.trusted), (0, np.ones(len(block.sizes), bool)))]
        return pa.table([block.doc_ids, pa.array(block.sizes), *(pa.array(x, pa.float64(), from_pandas=True) for x in found)],
                        names=[part.split()[0] for part in SCORES.split(", ")])

    cells = whole.unionByName(sent.where("part = -1")).unionByName(back.where("block is not null"))
    return cells.groupBy("block").applyInArrow(score, SCORES).withColumn(
        "score", F.coalesce(F.col("target_loss") - F.col("background_loss"), F.lit(0.0)))

"""Toxic passages and a calibrated score for each document.

Each word gets the log-odds of occurring in toxic documents.  A word seldom seen borrows from its
beginning: the rates of longer beginnings are shrunk towards those of shorter ones by Dirichlet
priors.  A linear scan finds every maximal scoring passage.  Long texts reach high scores by
chance, so passages are rated by the extreme-value distribution of the best score of clean text,
and a logistic curve fitted on documents that no word was learned from gives the probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.common import materialize

#: Labelled documents that the model is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
#: Beginnings of words that count as features besides the words.
PREFIXES = range(3, 9)
#: Labelled documents that a feature must occur in.
MIN_DOCUMENTS = 3
PRIOR_WEIGHT = 2.0
#: What every word costs, so that passages end.
WORD_COST = 0.5
EDGES = ".,;:!?\"'()[]{}<>|*#$%&"


def word_features(word: str) -> list[str]:
    """The word's beginnings, shortest first, and the word itself (marked by a final space)."""
    return [word[:n] for n in PREFIXES if n < len(word)] + [word + " "]


def words_of(text: str) -> list[str]:
    return [word.strip(EDGES) for word in text.lower().split()]


def log_odds(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Each feature's log-odds against the share of toxic documents, from its document counts."""
    root = (toxic + 0.5) / (toxic + clean + 1)
    rates: dict[str, float] = {}
    for feature in sorted(counts, key=lambda f: (len(f), f)):
        parent, word = root, feature.rstrip(" ")
        for n in range(min(len(feature) - 1, PREFIXES[-1]), PREFIXES[0] - 1, -1):
            if word[:n] != feature and word[:n] in rates:
                parent = rates[word[:n]]
                break
        bad, good = counts[feature]
        rates[feature] = (bad + PRIOR_WEIGHT * parent) / (bad + good + PRIOR_WEIGHT)
    return {f: float(np.log(r / (1 - r)) - np.log(root / (1 - root))) for f, r in rates.items()}


class WordScores(dict):
    """Scores by word as it stands in the text; the longest known feature decides."""

    def __init__(self, odds: dict[str, float]) -> None:
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        core = word.strip(EDGES)
        score = next((self.odds[f] for f in reversed(word_features(core)) if f in self.odds), 0.0) - WORD_COST
        if len(self) < 500_000:
            self[word] = score
        return score


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in order, by the linear-time scan.

    Only words with a positive score are visited; sums up to a place come from one running total.
    """
    sums = np.r_[0.0, np.cumsum(scores)]
    found: list[list] = []  # start, end, sum before, sum after, index of the last one with a smaller sum before
    for at in np.flatnonzero(scores > 0).tolist():
        new = [at, at + 1, float(sums[at]), float(sums[at + 1]), -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3], -1]
            del found[j:]
    return [(start, end, after - before) for start, end, before, after, _ in found]


def evidence(segments: list[tuple[int, int, float]], n_words: int, rate: float, scale: float) -> tuple[float, list]:
    """The document's summed surprise, and its significant passages.

    A passage's surprise is how far its score lies above the best score that clean text of this
    length usually has.  Without a significant passage the best surprise, below zero, is returned.
    """
    usual = np.log(scale * max(n_words, 1))
    surprise = [(rate * score - usual, start, end) for start, end, score in segments]
    found = [(start, end) for s, start, end in surprise if s > 0]
    if found:
        return float(sum(s for s, _, _ in surprise if s > 0)), found
    return float(max((s for s, _, _ in surprise), default=-usual)), []


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton steps with a light pull to (0, 1).

    A step that would lower the penalised likelihood is halved until it does not, since full steps
    diverge when the evidence spans several orders of magnitude.
    """
    rows, centre = np.c_[np.ones(len(x)), x], np.array([0.0, 1.0])

    def likelihood(at: np.ndarray) -> float:
        z = rows @ at
        return float((y * z - np.logaddexp(0, z)).sum() - ((at - centre) ** 2).sum() / 2)

    at, now = centre, likelihood(centre)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (y - p) - (at - centre)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2), slope)
        while np.abs(step).max() > 1e-9 and likelihood(at + step) < now:
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        at, now = at + step, likelihood(at + step)
    return float(at[0]), max(float(at[1]), 1e-3)


def extremes(values: np.ndarray, times: np.ndarray, sizes: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Rate and scale of the best score of clean text: exp(-scale * words * exp(-rate * score)).

    ``values`` and ``times`` count the word scores of clean texts; ``sizes`` and ``best`` are their lengths
    and best passages.
    """
    if not len(sizes):
        return 1.0, 1.0
    low, high = 0.0, 2.0
    for _ in range(40):  # the positive root of E[exp(rate * score)] = 1
        rate = (low + high) / 2
        low, high = (low, rate) if (np.exp(rate * values) * times).sum() > times.sum() else (rate, high)
    return rate, len(sizes) / float((sizes * np.exp(-rate * best)).sum())


def score_words(text: str, scores: WordScores) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(scores.__getitem__, words), float, len(words))


class Model(NamedTuple):
    """Word scores (broadcast), extreme-value parameters and the probability curve."""

    odds: Broadcast
    rate: float = 1.0
    scale: float = 1.0
    curve: tuple[float, float] = (0.0, 1.0)

    def evidence(self, text: str, scores: WordScores) -> tuple[float, list[tuple[int, int]]]:
        values = score_words(text, scores)
        return evidence(passages(values), len(values), self.rate, self.scale)

    def judge(self, text: str, scores: WordScores) -> tuple[float, list[tuple[int, int]]]:
        x, found = self.evidence(text, scores)
        return float(1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * x, -30, 30)))), found


def calibrate(model: Model, held: DataFrame) -> Model:
    """Extreme-value parameters and curve from texts (text, toxic) that no word was learned from.

    Texts are scored where they lie; two numbers for each text and a histogram of word scores come back.
    """

    def survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, seen, texts = WordScores(model.odds.value), Counter(), []
        for batch in batches:
            for text in batch.column(0).to_pylist():
                values = score_words(text, scores)
                if len(values):
                    texts.append((len(values), max((s for _, _, s in passages(values)), default=0.0)))
                    found, times = np.unique(np.round(values, 2), return_counts=True)
                    seen.update(dict(zip(found.tolist(), times.tolist())))
        rows = [(False, times, value) for value, times in seen.items()] + [(True, *text) for text in texts]
        yield pa.RecordBatch.from_pylist([dict(zip(("whole", "n", "score"), row)) for row in rows], pa.schema(
            [("whole", pa.bool_()), ("n", pa.int64()), ("score", pa.float64())]))

    rows = held.where("toxic = 0").select("text").mapInArrow(survey, "whole boolean, n long, score double").toPandas()
    words, texts = rows[~rows.whole.astype(bool)], rows[rows.whole.astype(bool)]
    rate, scale = extremes(words.score.to_numpy(), words.n.to_numpy(), texts.n.to_numpy(), texts.score.to_numpy())
    model = model._replace(rate=rate, scale=scale)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.odds.value)
        for batch in batches:
            x = [model.evidence(text, scores)[0] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch.column(1)], names=["x", "toxic"])

    points = held.select("text", "toxic").mapInArrow(weigh, "x double, toxic int").toPandas().sort_values(["x", "toxic"])
    return model._replace(curve=fit_curve(points.x.to_numpy(), points.toxic.to_numpy(float))) if len(points) else model


def fold(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, 0 to 4, by the CRC-32 of the id as text; 0 is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(0))


def fit(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on labelled rows outside the held-out fold: words on folds 1 to 3, the curve on fold 4.

    At most ``training_documents`` rows are used, chosen by a hash of their id.  Their ids, the
    features found in several of them and two numbers for each text are all that reaches the driver.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("fold", fold()).where("fold > 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents))
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    known = materialize(known.dropDuplicates(["doc_id"]).select("text", F.col("toxic").cast("int").alias("toxic"), "fold"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[toxic].update({f for word in set(words_of(text)) for f in word_features(word)})
                found[toxic][""] += 1
        every = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(every, pa.string()), *(pa.array([found[i][f] for f in every], pa.int64()) for i in (1, 0))],
            names=["feature", "bad", "good"])

    counts = materialize(known.where("fold < 4").select("text", "toxic").mapInArrow(count, "feature string, bad long, good long")
                         .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
                         .where(f"bad + good >= {MIN_DOCUMENTS} or feature = ''"))
    total = counts.where("feature = ''").first()
    sizes = (total.bad, total.good) if total else (0, 0)
    odds = log_odds({r.feature: (r.bad, r.good) for r in counts.where("feature != ''").toLocalIterator()}, *sizes)
    return calibrate(Model(docs.sparkSession.sparkContext.broadcast(odds)), known.where("fold = 4"))


SCHEMA = "doc_id long, score double, passages string"


def score_toxicity(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(doc_id, held_out, score, predicted, passages) for every row of ``docs`` (doc_id, text, ...).

    ``labels`` holds (doc_id, toxic); nulls there do not matter, of repeated ids the worst counts.
    ``passages`` lists the significant passages as ``first word:end`` pairs.  Null and empty texts
    get the score of a text without passages.  Without labels every score says nothing.
    """
    model = fit(docs, labels, training_documents)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(model.odds.value)
        for batch in batches:
            judged = [model.judge(text or "", scores) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in judged], pa.float64()),
                 pa.array([",".join(f"{a}:{b}" for a, b in found) for _, found in judged], pa.string())],
                names=["doc_id", "score", "passages"])

    judged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, SCHEMA)
    return judged.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")

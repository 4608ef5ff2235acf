"""Personal data in text: exact patterns, and a conditional random field for the rest.

Patterns find e-mail addresses, IP addresses, payment cards and international phone numbers.  A
linear-chain conditional random field adds what only shape and context give away: names, secrets,
written-out addresses, local phone numbers and card-like numbers.  It sees each word's shape and
that of its neighbours, is trained from a small labelled table, and labels whole lines by the
Viterbi algorithm, many lines at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.llm.pii_examples import labelled_lines

KINDS = ("email", "ip", "card", "phone", "secret", "name")
#: Labels of the field: 0 for other words, the kinds, and words that lead up to a span, which is how
#: the field remembers the "name" of "my name is" for longer than one word.
LABELS = ("other", *KINDS, "lead")
LEAD = len(KINDS) + 1

CUES = frozenset(("token", "secret", "password", "key", "mail", "phone", "tel", "call", "fax", "mobile", "card",
                  "dear", "mr", "mrs", "ms", "dr", "name", "signed", "contact", "regards", "sincerely", "email",
                  "is", "was", "number", "me", "us", "by", "(at)", "[at]", "(dot)", "[dot]", "="))
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = "\"'.,;:!?|*#$%&<>{}"
#: What :func:`shape` finds in most words: small letters only, and no cue.
PLAIN = ("any", "plain")
#: A field remembers the shapes of so many words before it starts anew.
REMEMBERED = 200_000
#: So many texts are labelled together, which bounds memory.
TEXTS_AT_ONCE = 200


def shape(word: str) -> tuple[str, ...]:
    """The features of one word."""
    if word.islower() and word.isalpha() and word not in CUES:
        return PLAIN
    core, low = word.strip(EDGES), word.lower()
    digits = 0 if core.isalpha() else sum(map(str.isdigit, core))
    initial = len(core) == 1 and core.isupper() and word[1:2] == "."
    found = ["any", "initial" if initial else "capitals" if core.isupper() else
             "title" if core[:1].isupper() and core[-1:].islower() else "plain"]
    if digits:
        letters = sum(map(str.isalpha, core))
        size = next(str(most) for most in (2, 3, 4, 6, 8, 12, 19, 10**9) if digits <= most)
        found += [f"digits{size}", "mixed" if letters else "number", f"number{size}" if not letters else "code"]
        found += ["dash"] if re.fullmatch(r"\(?[0-9]+\)?(-[0-9]+)+", core) else []
        found += ["dot"] if "." in core else []
        found += ["colon"] if ":" in core else []
    cue = low if low in CUES else core.lower().replace("-", "_").rpartition("_")[2]  # an api_key is a key
    found += [f"cue {cue}"] if cue in CUES else []
    found += ["quoted"] if '"' in word or "'" in word else []
    found += ["stop"] if word[-1:] in ".!?|" and cue not in CUES and not initial else []
    return tuple(found)


def parse_example(line: str) -> tuple[list[str], list[int]]:
    """Words and labels of a marked line."""
    words, labels, label = [], [], 0
    for word in line.split():
        if word[0] == "~":
            words.append(word[1:])
            labels.append(LEAD)
            continue
        if word[0] == "[" and word[1:] in KINDS:
            label = LABELS.index(word[1:])
            continue
        ends = label and word.endswith("]") and word not in CUES
        words.append(word[:-1] if ends else word)
        labels.append(label)
        label = 0 if ends else label
    return words, labels


class Field:
    """A linear-chain conditional random field over :func:`shape` features of a word and its neighbours."""

    def __init__(self, examples: Iterable[str] | None = None, rounds: int = 300, rate: float = 0.1, decay: float = 0.01):
        parsed = [parse_example(line) for line in (labelled_lines() if examples is None else examples)]
        names = sorted({f for words, _ in parsed for w in words for f in shape(w)})
        self.features = {name: i for i, name in enumerate(names)}
        self.codes: dict[str, int] = {}
        self.shapes: dict[tuple, int] = {(): 0}
        self.numbers: dict[tuple[str, ...], int] = {}
        n, k, longest = len(parsed), len(LABELS), max(len(words) for words, _ in parsed)
        rows = np.zeros((n, longest + 2, len(names)))
        gold = np.zeros((n, longest), int)
        inside = np.zeros((n, longest), bool)
        for i, (words, labels) in enumerate(parsed):
            for t, word in enumerate(words):
                rows[i, t + 1, [self.features[f] for f in shape(word)]] = 1
            gold[i, :len(labels)], inside[i, :len(labels)] = labels, True
        seen = np.concatenate([rows[:, 1:-1], rows[:, :-2], rows[:, 2:]], axis=2)
        truth = np.eye(k)[gold] * inside[..., None]
        steps = np.einsum("ntk,ntl->kl", truth[:, :-1], truth[:, 1:])
        weights = [np.zeros((seen.shape[2], k)), np.zeros((k, k))]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for round_ in range(1, rounds + 1):
            single, double = self._expected(seen @ weights[0], weights[1], inside)
            slopes = [np.tensordot(seen, truth - single, axes=([0, 1], [0, 1])), steps - double]
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                slope = slope - decay * w
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                w += rate * (mean / (1 - 0.9**round_)) / (np.sqrt(square / (1 - 0.99**round_)) + 1e-8)
        self.here, self.before, self.after = np.split(weights[0], 3)
        self.steps = weights[1]

    @staticmethod
    def _expected(scores: np.ndarray, steps: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label and label-pair probabilities, by forward and backward sums."""
        def total(values: np.ndarray, axis: int) -> np.ndarray:
            top = values.max(axis=axis, keepdims=True)
            return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)

        n, longest, k = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(inside[:, t, None], total(ahead[:, t - 1, :, None] + steps, 1) + scores[:, t],
                                   ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            back[:, t] = np.where(inside[:, t + 1, None], total(steps + (scores + back)[:, t + 1, None, :], 2), 0)
        whole = total(ahead[:, -1], 1)[:, None, None]
        single = np.exp(ahead + back - whole) * inside[..., None]
        pairs = ahead[:, :-1, :, None] + steps + (scores + back)[:, 1:, None, :] - whole[..., None]
        double = np.where(inside[:, 1:, None, None], np.exp(np.minimum(pairs, 0)), 0).sum(axis=(0, 1))
        return single, double

    def code(self, word: str) -> int:
        """A number for the word's shape; words of one shape share it."""
        names = shape(word)
        number = self.numbers.get(names)
        if number is None:
            found = tuple(sorted(self.features[f] for f in names if f in self.features))
            number = self.numbers[names] = self.shapes.setdefault(found, len(self.shapes))
        return number

    def line_codes(self, lines: list[list[str]]) -> np.ndarray:
        """The numbers of all words; each different word is looked at once."""
        if len(self.codes) > REMEMBERED:
            self.codes.clear()
        for word in set().union(*lines).difference(self.codes):
            self.codes[word] = self.code(word)
        return np.fromiter(map(self.codes.__getitem__, chain.from_iterable(lines)), int)

    def open_words(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most that each word could gain by another label than ``other``, whatever its neighbours' labels.

        Words in a row that gain less than nothing together are likeliest labelled ``other`` throughout.
        """
        steps = self.steps - self.steps[0, 0]
        if steps[:, 0].max() > 0:
            return np.zeros(len(scores))
        best = steps.max(axis=0)[1:]
        gains = scores[:, 1:] - scores[:, :1]
        return (gains + np.where(first[:, None], np.maximum(best, 0), best)).max(axis=1)

    def label(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each line's words."""
        sizes = np.array([len(line) for line in lines], int)
        codes = self.line_codes(lines)
        if not len(codes):
            return [codes for _ in lines]
        none = len(self.shapes)  # stands for the neighbour that a line's end lacks
        seen = np.zeros((none + 1, len(self.features)))
        for found, number in self.shapes.items():
            seen[number, list(found)] = 1
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        last = np.zeros(len(codes), bool)
        last[(starts + sizes - 1)[sizes > 0]] = True
        before, after = np.r_[none, np.where(last, none, codes)[:-1]], np.where(last, none, np.r_[codes[1:], none])
        # Few different words in context make up all text: each is scored once.
        contexts, which = np.unique((codes * (none + 1) + before) * (none + 1) + after, return_inverse=True)
        here, before, after = contexts // (none + 1) ** 2, contexts // (none + 1) % (none + 1), contexts % (none + 1)
        scores = (seen @ self.here)[here] + (seen @ self.before)[before] + (seen @ self.after)[after]
        total = np.cumsum(self.open_words(scores, before == none)[which])
        scores = scores[which]
        labels = np.zeros(len(codes), int)
        out = [labels[start:start + size] for start, size in zip(starts, sizes)]
        # Only words in some row that could gain are looked at further; the words around such a stretch are ``other``.
        unsure = np.maximum.accumulate(total[::-1])[::-1] - np.minimum.accumulate(np.r_[0, total[:-1]]) > -1e-6
        opens, closes = np.r_[True, last[:-1]], last
        begins = np.flatnonzero(unsure & (opens | ~np.r_[False, unsure[:-1]]))
        if not len(begins):
            return out
        ends = np.flatnonzero(unsure & (closes | ~np.r_[unsure[1:], False]))
        scores[begins[~opens[begins]]] += self.steps[0]
        scores[ends[~closes[ends]]] += self.steps[:, 0]
        last = np.zeros(len(codes), bool)
        last[ends] = True
        order = np.argsort(begins - ends, kind="stable")
        starts, sizes = begins[order], (ends - begins + 1)[order]
        came = np.zeros(scores.shape, np.int8)
        for t in range(1, sizes[0]):
            at = starts[:np.searchsorted(-sizes, -t)] + t
            ways = scores[at - 1][:, :, None] + self.steps
            came[at] = ways.argmax(axis=1)
            scores[at] += ways.max(axis=1)
        for t in range(sizes[0] - 1, -1, -1):
            at = starts[:np.searchsorted(-sizes, -t)] + t
            ends = last[at]
            labels[at[ends]] = scores[at[ends]].argmax(axis=1)
            on = at[~ends]
            labels[on] = came[on + 1, labels[on + 1]]
        return out


DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, sorted; matches that fail a check are dropped.

    The user part of an address is read backwards from its '@', which keeps long words linear.
    """
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, 0, free := domain.end()))
        at = text.find("@", max(at + 1, free))
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def all_spans(texts: list[str], field: Field) -> list[tuple[list, list]]:
    """For each text its pattern spans, and these with the field's spans that touch none of them."""
    if len(texts) > TEXTS_AT_ONCE:
        return [spans for i in range(0, len(texts), TEXTS_AT_ONCE) for spans in all_spans(texts[i:i + TEXTS_AT_ONCE], field)]
    lines = [text.split("\n") for text in texts]
    labelled = iter(field.label([WORD.findall(line) for found in lines for line in found]))
    out = []
    for text, found in zip(texts, lines):
        base = pattern_spans(text)
        added, begin = [], 0
        for line, labels in zip(found, labelled):
            begin, end = begin + len(line) + 1, begin + len(line)
            if not labels.any():
                continue
            words, t = list(WORD.finditer(text, end - len(line), end)), 0
            while t < len(labels):
                end = t + 1
                while end < len(labels) and labels[end] == labels[t]:
                    end += 1
                if 0 < labels[t] < LEAD:
                    start, stop = words[t].start(), words[end - 1].end()
                    while start < stop and text[start] in EDGES:
                        start += 1
                    while start < stop and text[stop - 1] in EDGES:
                        stop -= 1
                    if start < stop:
                        added.append((start, int(labels[t]) - 1, stop))
                t = end
        out.append((base, sorted(base + free_of(added, base)) if added else base))
    return out


def free_of(added: list, base: list) -> list:
    """The spans of ``added`` that overlap none of ``base``; both are sorted by start."""
    kept, i, reach = [], 0, 0
    for span in added:
        while i < len(base) and base[i][0] < span[2]:
            reach = max(reach, base[i][2])
            i += 1
        if reach <= span[0]:
            kept.append(span)
    return kept


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       examples: Iterable[str] | None = None) -> DataFrame:
    """Every row's pattern counts, a checksum of the pattern spans, and all ``kind:start:end`` spans.

    Positions count code points, ends are exclusive.  A null text is empty and has no spans.
    Repeated rows each give a row.
    """
    field = Field(examples)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = all_spans([t or "" for t in batch.column(1).to_pylist()], field)
            counts = [pa.array([sum(s[1] == kind for s in base) for base, _ in found], pa.int64()) for kind in range(4)]
            sums = pa.array([hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in found], pa.string())
            spans = pa.array([joined(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, sums, spans],
                                             names=[part.split()[0] for part in SCHEMA.split(", ")])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(work, SCHEMA)


def mask_personal_data(docs: DataFrame, text: str = "text", examples: Iterable[str] | None = None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<email>``; nulls stay null."""
    field = Field(examples)
    place = docs.columns.index(text)

    def masked(body: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                parts += [body[done:start], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join(parts) + body[done:]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = all_spans([t or "" for t in texts], field)
            new = [None if t is None else masked(t, every) for t, (_, every) in zip(texts, found)]
            columns = list(batch.columns)
            columns[place] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(work, docs.schema)

"""Licence notices found by patience alignment.

A template names its licence by marked phrases.  Wherever the first of them stands, the text
is aligned with the template: words that occur once in both are anchors, the longest run of anchors in the same order is kept, and the gaps between
them are aligned in the same way.  The share of the template's words that found a partner is its
coverage, which bears inserted names, changed words and line breaks; only the marked phrases must
be whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_CONDITIONS = """
[Redistribution and use in source and binary forms], with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_NO_ENDORSEMENT = """
[Neither the name] of the copyright holder nor the names of its contributors may be used to [endorse or promote products]
derived from this software without specific prior written permission."""
_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
        "AGPL-3.0": ("Affero ", "3")}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: (SPDX identifier, text) of notices, headers and short licences; ``[phrases]`` tell the licence from others.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("Apache-2.0", """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
     an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
     specific language governing permissions and limitations under the License."""),
    ("BSD-3-Clause", "Use of this source code is governed by a [BSD-style] license."),
    ("BSD-2-Clause", _CONDITIONS + _DISCLAIMER),
    ("BSD-3-Clause", _CONDITIONS + _NO_ENDORSEMENT + _DISCLAIMER),
    ("ISC", """[Permission to use, copy, modify, and/or distribute this software] for any purpose with or without fee is hereby
     granted, [provided that the above copyright notice] and this permission notice appear in all copies. THE SOFTWARE IS
     PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
     OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
     CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
     CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
     SOFTWARE."""),
    ("MIT", "Released under the [MIT License]."),
    ("MIT", """[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
     persons to whom the Software is furnished to do so, subject to the following conditions: [The above copyright notice]
     and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
     PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
     MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
     HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
     ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
    *((name, f"This work is licensed under the [GNU {kind}General Public License, version {version}].")
      for name, (kind, version) in _GNU.items()),
    *((name, f"""under the terms of the [GNU {kind}General Public License] as published by the Free Software Foundation,
       either [version {version}] of the License, or (at your option) any later version.""")
      for name, (kind, version) in _GNU.items()),
    *((f"CC-{kind}-4.0", f"Licensed under [CC {kind} 4.0].") for kind in _CC),
    *((f"CC-{kind}-4.0", f"This work is licensed under a [Creative Commons {name} 4.0] International License.")
      for kind, name in _CC.items()),
]
#: The titles of the licences whose whole texts are in the folder ``license_texts``.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
MIN_COVERAGE = 0.8
#: A "v" before a number is a word of its own, so that "v3" and "version 3" are alike.
WORD = re.compile(r"(?<![^\W_])[vV](?=\.?\s?[0-9])|[^\W_]+(?:[.-][^\W_]+)*")


def plain_word(word: str) -> str:
    """One spelling for words that mean the same in a notice."""
    low = word.lower()
    return {"v": "version", "licence": "license", "licenced": "licensed"}.get(low) or (
        low.removesuffix(".0") if low[0].isdecimal() else low)


class Template:
    """The words of a notice, and the (start, end) places of the phrases that must be whole."""

    def __init__(self, name: str, text: str) -> None:
        self.name, self.words, self.phrases = name, [], []
        for i, part in enumerate(re.split(r"[\[\]]", text)):
            start = len(self.words)
            self.words += [plain_word(m[0]) for m in WORD.finditer(part)]
            if i % 2:
                self.phrases.append((start, len(self.words)))

    @classmethod
    def whole(cls, name: str, title: str) -> Template:
        """The licence text of that name, told from others by its title."""
        text = (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text("utf-8")
        made, title = cls(name, re.sub(r"[\[\]]", " ", text)), cls(name, title).words
        start = next(i for i in range(len(made.words)) if made.words[i:i + len(title)] == title)
        made.phrases = [(start, start + len(title))]
        return made


def rising(places: list[int]) -> list[int]:
    """Indexes of a longest rising subsequence, by patience sorting."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(places)
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        before[i] = last[pile - 1] if pile else -1
        tops[pile:pile + 1], last[pile:pile + 1] = [place], [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising in both lists."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        where = {word: i for i, word in enumerate(text[a:b], a) if ours[word] == 1}
        anchors = [(where[word], j) for j, word in enumerate(template[c:d], c) if theirs[word] == 1 and word in where]
        anchors = [anchors[i] for i in rising([i for i, _ in anchors])]
        if anchors:
            pairs += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, l) for (i, j), (k, l) in zip(ends, ends[1:])]
    return sorted(pairs)


def notices(text: str, templates: list[Template], least: float = MIN_COVERAGE) -> list[tuple[float, str, int, int]]:
    """(coverage, licence, start, end) of each notice in order; positions count code points.

    Where several templates fit one place, the one with the most words found there counts.  Only the
    text next to a template's first phrase is looked at, so long texts stay linear.
    """
    low = text.lower()
    near = {}
    for template in templates:
        first = template.words[template.phrases[0][0]]
        if first in low:
            near.setdefault(first, []).append(template)
    if not near:
        return []
    words = list(WORD.finditer(text))
    plain = [plain_word(m[0]) for m in words]
    found, free = [], 0
    for at, word in enumerate(plain):
        if at < free or word not in near:
            continue
        best = None
        for template in near[word]:
            size, (begin, end) = len(template.words), template.phrases[0]
            if plain[at:at + end - begin] != template.words[begin:end]:
                continue
            slack = size // 2 + 4
            start = max(free, at - begin - slack)
            part = plain[start:at - begin + size + slack]
            if len(part) < least * size:
                continue
            # The phrase is where both are joined; what is before and after it is aligned on its own.
            here = at - start
            pairs = [*align(part[:here], template.words[:begin]), *((here + i, begin + i) for i in range(end - begin)),
                     *((i + here + end - begin, j + end) for i, j in align(part[here + end - begin:], template.words[end:]))]
            # Words far from the rest of the notice are chance; the span must stay near the template's length.
            if len(pairs) < least * size or pairs[-1][0] - pairs[0][0] >= 2 * size:
                continue
            place = {j: i for i, j in pairs}
            if any(place.get(j, -1) != place.get(a, -2) + j - a for a, b in template.phrases for j in range(a, b)):
                continue
            if best is None or len(pairs) > best[0]:
                best = len(pairs), len(pairs) / size, template.name, start + pairs[0][0], start + pairs[-1][0] + 1
        if best:
            _, coverage, name, start, free = best
            found.append((coverage, name, words[start].start(), words[free - 1].end()))
    return found


SCHEMA = "doc_id long, license string, coverage double, notices string"


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES, least: float = MIN_COVERAGE) -> DataFrame:
    """Every row's best covered licence (of equals the first in the text) and all ``licence:start:end`` notices.

    Besides ``templates`` the whole texts of ``TITLES`` are looked for.  ``docs`` has doc_id and text.  Texts without a notice, null and empty ones included, have a
    null licence and coverage 0.  Repeated rows each give a row.
    """
    split = [*(Template(*t) for t in templates), *(Template.whole(*t) for t in TITLES.items())]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [notices(text or "", split, least) for text in batch.column(1).to_pylist()]
            best = [max(f, key=lambda notice: notice[0], default=(0.0, None)) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b[1] for b in best], pa.string()), pa.array([b[0] for b in best], pa.float64()),
                 pa.array([",".join(f"{name}:{a}:{b}" for _, name, a, b in f) for f in found], pa.string())],
                names=["doc_id", "license", "coverage", "notices"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, SCHEMA)

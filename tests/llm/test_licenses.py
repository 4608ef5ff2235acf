import random
import re
from itertools import combinations
from pathlib import Path

import pytest

from hotspot_analytics.llm import licenses


def test_longest_rising_run_equals_brute_force():
    pick = random.Random(4)
    for _ in range(300):
        places = pick.sample(range(20), pick.randint(0, 9))
        found = [places[i] for i in licenses.rising(places)]
        assert found == sorted(found)
        longest = max(n for n in range(len(places) + 1) for c in combinations(places, n) if list(c) == sorted(c))
        assert len(found) == longest


def test_notices_with_changes(spark, odd_docs):
    texts = ["Some text.\nLicensed under the\nApache License, Version 2.0.\nMore.",
             "This fine work is licensed under the GNU General Public License, version 3. " * 2,
             "the license fee was paid", "Released under the MIT License, and licensed under CC BY 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(docs).orderBy("doc_id").collect()
    assert [r.license for r in rows] == ["Apache-2.0", "GPL-3.0", None, "MIT"]
    assert [len(r.notices.split(",")) if r.notices else 0 for r in rows] == [1, 2, 0, 2]
    name, start, end = rows[0].notices.split(":")
    assert texts[0][int(start):int(end)] == "Licensed under the\nApache License, Version 2.0"
    assert licenses.find_licenses(odd_docs).where("coverage = 0 and license is null").count() == odd_docs.count()


@pytest.fixture(scope="module")
def templates():
    return [*(licenses.Template(*t) for t in licenses.TEMPLATES), *(licenses.Template.whole(*t) for t in licenses.TITLES.items())]


def test_every_template_is_found_as_itself(templates):
    texts = [(name, re.sub(r"[\[\]]", "", text)) for name, text in licenses.TEMPLATES]
    folder = Path(licenses.__file__).parent / "license_texts"
    texts += [(name, (folder / f"{name}.txt").read_text("utf-8")) for name in licenses.TITLES]
    for name, text in texts:
        found = licenses.notices(f"Some words before.\n{text}\nAnd after it.", templates)
        assert [(f[0], f[1]) for f in found] == [(1.0, name)]


def test_headers_with_other_words(templates):
    header = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."""
    assert [f[1] for f in licenses.notices(header, templates)] == ["GPL-3.0"]
    assert [f[1] for f in licenses.notices("Licensed under the Apache Licence v2", templates)] == ["Apache-2.0"]


def test_other_licences_get_no_wrong_name(templates):
    for text in ("Released under the BSD License.", "Licensed under CC BY-XX 4.0.", "Licensed under the Apache License, Version 1.1.",
                 "This work is licensed under the GNU Library General Public License, version 2."):
        assert licenses.notices(text, templates) == []
    assert [f[1] for f in licenses.notices("Licensed under CC BY-ND 4.0.", templates)] == ["CC-BY-ND-4.0"]

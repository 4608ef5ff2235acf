import random
import re

import numpy as np
import pytest

from hotspot_analytics.llm import pii


@pytest.fixture(scope="module")
def field():
    return pii.Field()


def test_patterns_equal_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    pick = random.Random(5)
    for _ in range(20_000):
        text = "".join(pick.choices("a.@-1 +2", k=pick.randint(1, 25)))
        plain = sorted([(m.start(), 0, m.end()) for m in email.finditer(text)] + [
            (m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))])
        assert [s for s in pii.pattern_spans(text) if s[1] < 2] == plain


def test_field_finds_unseen_spans_and_leaves_prose(field):
    # Names, numbers and secrets are made up for the test.
    texts = ['we set token = "77ab99cd01ef23aa45bb" for it', "see Mrs. Clara for that", "phone 555-0190 or ask",
             "The house was there. And in 2019 version 3.1 of the Plan followed."]
    added = [[text[a:b] for a, _, b in every] for text, (_, every) in zip(texts, pii.all_spans(texts, field))]
    assert added == [["77ab99cd01ef23aa45bb"], ["Clara"], ["555-0190"], []]


#: Made up for the test; neither wording nor names are those of the training lines.  Spans are in brackets.
UNSEEN = """
Good morning, my name is [Charlotte Whitfield] and this parcel never came
For questions about the lease contact [Rashid Qureshi] before Friday
The form was signed by [Beatriz Almeida] last week
Many thanks, Mr. [Oduya] , for the quick answer
Dear [Jonathan] , thanks for coming
We spoke to Mrs. [Henrietta Vance] about it
Her name is [Saoirse] , I think
Regards, [Emily Thornton]
The password is [kitten42] so keep it safe
api_key: [9fK2mQ8xLw3Zr7Tb]
Set client_secret = [b7e91c04d2aa57f3308e] in the settings file
our wifi password: [blueDoor77]
You can call [415 555 0199] before noon
Office phone: [(212) 555-0147]
If in doubt call me at [646-555-0163] tonight
Tel. [030 5550122] is the front desk
write to [bob (at) hosting (dot) com] for a copy
She paid with [4111 2222 3333 4445] yesterday
Refund to card [5105105105105101] was refused
In 2021 the Old Bridge was closed for 3 months
New York and Los Angeles are cities
Version 2.4.1 fixes 17 errors
the winner was Professor Plum
This is London calling
Your number is 42
The key is under the mat. Nobody called.
They call it the Secret Garden, by the way
A password was lost and the phone was broken
Contact lenses are sold in packs of 30
Is this by Monday or by Tuesday?
The Treaty of Westphalia ended the war in 1648
Page 212 lists 1500 names in 12 columns
""".strip().splitlines()


def test_wording_and_names_that_training_never_saw(field):
    texts = [re.sub(r"[\[\]]", "", line) for line in UNSEEN]
    wanted = {(i, text) for i, line in enumerate(UNSEEN) for text in re.findall(r"\[(.*?)\]", line)}
    found = {(i, texts[i][start:end]) for i, (_, every) in enumerate(pii.all_spans(texts, field)) for start, _, end in every}
    right = len(found & wanted)
    assert right / len(wanted) >= 0.9 and right / len(found) >= 0.9, (found - wanted, wanted - found)


def test_every_line_reaches_the_field(field, monkeypatch):
    # All names are made up for the test.
    texts = ["NAME: Maria Lopez and this is the house", "The plan.\nSIGNED: Paul Martin\n", "DEAR Tom Becker", "New York",
             "The house of the Old King\n\nName: Anna Weber", "key = \u0661\u0662\u0663\u0664\u0665\u0666 \"x\"", "Call Me That Name"]
    found = pii.all_spans(texts, field)
    assert [texts[i][a:b] for i in (0, 1, 3) for a, _, b in found[i][1]] == ["Maria Lopez", "Paul Martin"]
    monkeypatch.setattr(field, "open_words", lambda scores, first: np.ones(len(scores), bool))
    assert pii.all_spans(texts, field) == found


def test_long_lines_are_followed_only_where_a_span_could_be(field, monkeypatch):
    # All names are made up for the test.
    pick, words = random.Random(7), [re.sub(r"[\[\]]", "", word) for line in UNSEEN for word in line.split()]
    lines = [pick.choices(words + ["plain", "words"] * 200, k=pick.randint(0, 120)) for _ in range(300)]
    long = [["plain"] * 500 + "NAME: Maria Lopez".split() + ["words"] * 500]
    found, steps, search = field.label(lines), [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *args: steps.append(1) or search(*args))
    named = field.label(long)
    assert list(np.flatnonzero(named[0] == pii.LABELS.index("name"))) == [501, 502] and len(steps) < 50
    monkeypatch.setattr(field, "open_words", lambda scores, first: np.ones(len(scores), bool))
    assert any(labels.any() for labels in found)
    assert all(map(np.array_equal, [*found, *named], field.label(lines + long)))


def test_viterbi_equals_enumeration(field):
    from itertools import product

    words = "ask Dr. Weber for 4929123456781234".split()
    rows = [[pii.Field.code(field, w)] for w in words]
    best = field.label([words, [], ["the"]])
    shapes = {number: list(found) for found, number in field.shapes.items()}
    here = [shapes[r[0]] for r in rows]

    def score(labels):
        total = 0.0
        for t, label in enumerate(labels):
            total += field.here[here[t], label].sum()
            total += field.before[here[t - 1], label].sum() if t else 0
            total += field.after[here[t + 1], label].sum() if t + 1 < len(words) else 0
            total += field.steps[labels[t - 1], label] if t else 0
        return total

    assert tuple(best[0]) == max(product(range(len(pii.LABELS)), repeat=len(words)), key=score)
    assert len(best[1]) == 0 and list(best[2]) == [0]


def test_masking_and_odd_rows(spark, odd_docs):
    assert pii.find_personal_data(odd_docs).count() == odd_docs.count()
    # Made up for the test.
    docs = spark.createDataFrame([(1, "mail a.b@example.org or 10.0.0.1 now"), (2, None)], "doc_id long, text string")
    assert [r.text for r in pii.mask_personal_data(docs).orderBy("doc_id").collect()] == ["mail <email> or <ip> now", None]
    assert [r.spans for r in pii.find_personal_data(docs).orderBy("doc_id").collect()] == ["email:5:20,ip:24:32", ""]

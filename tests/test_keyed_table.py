"""Tables kept by their changes, against a dictionary; all rows are made up for the test."""

import os
import random

import pyarrow.parquet as pq

from hotspot_analytics.streaming.keyed_table import KeyedTable, SeenNumbers

SCHEMA = "id bigint, place string, value int"


def test_versions_equal_a_dictionary(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "place", buckets=4, merge_after=3)
    pick, want, states = random.Random(1), {}, []
    row = lambda i, value: (i, None if i == 0 else f"p{i % 7}", value)
    assert not table.exists() and table.read().count() == 0
    for version in range(8):
        changed = {i: row(i, version * 100 + i) for i in pick.sample(range(30), 9)}
        gone = {i: want[i] for i in pick.sample(sorted(want), 2) if i not in changed} if want else {}
        table.write(spark.createDataFrame(list(changed.values()), SCHEMA), version, spark.createDataFrame(list(gone.values()), SCHEMA))
        want = {i: r for i, r in (want | changed).items() if i not in gone}
        states.append(dict(want))
        assert {tuple(r) for r in table.read().collect()} == set(want.values())
    assert {tuple(r) for r in table.read(below=4).collect()} == set(states[3].values())
    some = spark.createDataFrame([("p3",), ("p5",), ("p99",), (None,)], "place string")
    assert {tuple(r) for r in table.lookup(some).collect()} == {r for r in want.values() if r[1] in ("p3", "p5")}


def test_a_version_written_again_starts_from_the_one_before(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "place")
    for version, value in ((0, 1), (1, 2), (1, 3)):
        rows = table.read(below=version).selectExpr("id", "place", f"value + {value} as value") if version else \
            spark.createDataFrame([(1, "a", 1)], SCHEMA)
        table.write(rows, version)
        assert table.read(below=version + 1).first().value in (1, 3, 4)
    assert table.read().first().value in (3, 4)


def rows_written(folder) -> int:
    return sum(pq.read_metadata(os.path.join(path, name)).num_rows for path, _, names in os.walk(os.path.join(folder, "rows"))
               for name in names if name.endswith(".parquet"))


def test_a_change_writes_its_own_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "place")
    table.write(spark.range(20_000).selectExpr("id", "cast(id as string) as place", "1 as value"), 0)
    before = rows_written(tmp_path)
    table.write(spark.range(5).selectExpr("id", "cast(id as string) as place", "2 as value"), 1)
    assert before == 20_000 and rows_written(tmp_path) == before + 5
    assert table.read().groupBy().sum("value").first()[0] == 20_005


def test_seen_numbers(spark, tmp_path):
    pick, seen = random.Random(2), set()
    index = SeenNumbers(spark, str(tmp_path))
    for version in range(4):
        numbers = [pick.choice([pick.randrange(200), pick.randrange(32_700, 32_900), pick.randrange(1 << 40)]) for _ in range(150)]
        batch = spark.createDataFrame([(n, "x") for n in numbers + numbers[:20]], "seq bigint, body string")
        found = [r.seq for r in index.unseen(batch, version).collect()]
        # Nothing is looked up before there is an index.
        assert ("Join" in index.unseen(batch, version)._jdf.queryExecution().optimizedPlan().toString()) == (version > 0)
        assert sorted(found) == sorted(set(numbers) - seen)
        index.add(batch, version)
        seen |= set(numbers)
    assert index.unseen(batch).count() == 0

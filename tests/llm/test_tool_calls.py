import json

from hotspot_analytics.llm import tool_calls

TOOLS = [("find", [("n", "integer", False), ("q", "string", True)]), (None, None)]
CALLS = "conv_id long, call_id string, turn long, name string, arguments string, uses array<string>"


def test_every_status_and_order(spark):
    calls = spark.createDataFrame([
        (1, "a", 5, "find", '{ "q": "x",  "n": 2 }', None), (1, "b", 1, "find", '{"q": "y"}', ["a", "a", "zz"]),
        (1, "c", 2, "find", '{"q": "z"}', ["b", "a"]), (1, "d", 3, "fly", "{}", []), (1, "e", 3, "find", '{"q"', []),
        (1, "f", 3, "find", '{"n": "2", "k": 1}', []), (1, "g", 3, "find", '{"q": "x"}', ["h"]),
        (1, "h", 3, "find", '{"q": "x"}', ["g"]), (1, "i", 3, "find", "[1]", []), (2, "a", 1, "find", '{"q": "x"}', []),
        (1, "a", 6, "find", '{"q": "later"}', []), (None, "a", 1, "find", "{}", []), (2, None, 1, "find", "{}", [])], CALLS)
    results = spark.createDataFrame([(1, k, 9, f"r{k}") for k in "abcdefghi"] + [(1, "a", 10, "again"), (3, "x", 1, None)],
                                    "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame(TOOLS, "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = {(r.conv_id, r.call_id): r for r in tool_calls.link_calls(calls, results, tools).collect()}
    assert {k[1]: r.status for k, r in rows.items() if k[0] == 1} == {
        "a": "ok", "b": "ok", "c": "ok", "d": "unknown tool", "e": "bad json", "f": "bad arguments", "g": "circular",
        "h": "circular", "i": "bad arguments"}
    assert (rows[2, "a"].status, rows[3, "x"].status, len(rows)) == ("no result", "no call", 11)
    assert [rows[1, k].level for k in "abcg"] == [0, 1, 2, None]
    assert rows[1, "f"].errors == ["missing q", "not integer n", "unknown k"]
    assert rows[1, "a"].json == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"ra"}'
    assert json.loads(rows[1, "a"].json)["arguments"] == {"n": 2, "q": "x"}
    assert tool_calls.link_calls(calls.limit(0), results.limit(0), tools).count() == 0

"""Tool calls made up for the test: linking, order, validation and canonical JSON."""

from __future__ import annotations

import json

import pytest

from dayport.llm.tool_calls import canonical, link_tool_calls, problems

TOOLS = {"f": {"type": "object", "properties": {"n": {"type": "integer", "minimum": 0}}, "required": ["n"]}}
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, extra int"
RESULTS = "conv_id long, turn long, call_id string, content string"


def test_canonical_json():
    assert canonical({"b": 1.0, "a": [True, None, "é"]}) == '{"a":[true,null,"é"],"b":1}'


def test_problems():
    assert problems({"n": 1}, TOOLS["f"]) == [] == problems({"n": {"$result": "x"}}, TOOLS["f"])
    assert problems({"n": True}, TOOLS["f"]) == ["$.n: not integer"]
    assert problems({}, TOOLS["f"]) == ["$.n: missing"]
    assert problems({"n": -1}, TOOLS["f"]) == ["$.n: out of range"]


def test_schemas_that_cannot_be_checked_are_refused(spark):
    for schema in ({"anyOf": []}, {"properties": {"n": {"const": 1}}}, {"items": {"minItems": 1}}, {"additionalProperties": {}}):
        with pytest.raises(ValueError, match="unsupported"):
            link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), {"f": schema})


def test_links_and_order(spark):
    waits = '{"n": {"$result": "%s"}}'
    calls = [
        (1, 1, "a", "f", waits % "c", 0), (1, 3, "b", "f", '{"n": 2.0}', 0), (1, 5, "c", "f", waits % "b", 0),
        (1, 7, "x", "f", waits % "y", 0), (1, 7, "y", "f", waits % "x", 0), (2, 1, "a", "g", "{}", 0), (2, 1, "n", "f", None, 0),
        (2, 3, "j", "f", "{oops", 0), (2, 3, "huge", "f", '{"n":1e999}', 0), (2, 3, "b", "f", '{"n":1}', 0), (2, 4, "b", "f", '{"n":1}', 0), (None, 1, "a", "f", "{}", 0),
    ]
    results = [(1, 2, "a", "A"), (1, 4, "b", None), (1, 6, "c", "C"), (2, 9, "lost", "L"), (1, 8, "x", ""), (1, 8, "y", "")]
    linked = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), TOOLS).collect()
    got = {(r.conv_id, r.call_id): r for r in linked}
    assert {k: r.status for k, r in got.items()} == {
        (1, "a"): "ok", (1, "b"): "ok", (1, "c"): "ok", (1, "x"): "circular", (1, "y"): "circular", (2, "a"): "invalid",
        (2, "n"): "invalid", (2, "j"): "invalid", (2, "huge"): "invalid", (2, "b"): "no result", (2, "lost"): "no call",
    }
    order = sorted("abc", key=lambda c: (got[1, c].turn, got[1, c].step))
    assert order == ["b", "c", "a"] and got[2, "b"].n_rows == 2
    call = json.loads(got[1, "b"].call)["tool_calls"][0]
    assert call["function"]["arguments"] == '{"n":2}' and json.loads(got[1, "b"].result)["content"] == ""
    empty = spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS)
    assert link_tool_calls(*empty, TOOLS).collect() == []


def test_long_chains_and_circles_across_turns(spark):
    waits = '{"n": {"$result": "%s"}}'
    # Each call of the chain waits for the one before; some are many turns apart.
    calls = [(1, 1 + i // 60 * 30_000, f"c{i}", "f", waits % f"c{i - 1}" if i else '{"n": 1}', 0) for i in range(130)]
    calls += [(2, 1, "a", "f", waits % "b", 0), (2, 3, "b", "f", waits % "a", 0), (2, 5, "after", "f", waits % "b", 0)]
    calls += [(2, 50_000, "far", "f", waits % "a", 0), (2, 7, "self", "f", waits % "self", 0), (2, 9, "free", "f", waits % "none", 0)]
    linked = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), TOOLS).collect()
    got = {(r.conv_id, r.call_id): r for r in linked}
    assert {r.status for r in linked if r.conv_id == 1} == {"no result"}
    order = sorted(range(130), key=lambda i: (got[1, f"c{i}"].turn, got[1, f"c{i}"].step))
    assert order == list(range(130)) and got[1, "c59"].step == 59
    assert {k: got[2, k].status for k in ("a", "b", "after", "far", "self", "free")} == {
        "a": "circular", "b": "circular", "after": "circular", "far": "circular", "self": "circular", "free": "invalid",
    }
    assert got[2, "free"].problems == ["no call none"]
    assert got[2, "a"].turn is None and (got[2, "free"].turn, got[2, "free"].step) == (9, 0)

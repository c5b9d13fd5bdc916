"""Link tool calls to their results and format both as chat messages.

Calls and results are joined by conversation and call id.  Arguments may refer
to the result of another call as ``{"$result": "<call id>"}``; calls are ordered
so that each stands after those it waits for.  Arguments are checked against the
tool's JSON schema, and each linked pair becomes canonical JSON: sorted keys, no
blanks, one spelling for equal numbers.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayport.session import ship_package, work_root

_TYPES = {
    "string": str,
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
    "number": (int, float),
    "integer": int,
}
_PLACE = "place:struct<turn:long,step:int>"
#: Turns of a conversation whose calls are put in order together.
_BLOCK = 10_000
#: Calls without a turn stand before all others.
_NO_TURN = float("-inf")


def _plain(value: Any) -> Any:
    """Whole floats as integers, so that 1.0 and 1 are spelled alike."""
    if isinstance(value, float) and value.is_integer() and abs(value) < 1 << 53:
        return int(value)
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return [_plain(v) for v in value] if isinstance(value, list) else value


def canonical(value: Any) -> str:
    """Canonical JSON: sorted keys, no blanks, characters as they are."""
    return json.dumps(_plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


#: Keywords of a JSON schema that are checked, and those that say nothing about a value.
_CHECKED = frozenset(
    "type enum minimum maximum minLength maxLength pattern required properties additionalProperties items".split()
)
_NOTES = frozenset("title description default examples deprecated $schema $id $comment".split())


def require_known(schema: dict, at: str = "$") -> None:
    """Refuse a schema with keywords that would be passed over, as invalid values would then pass."""
    unknown = sorted(schema.keys() - _CHECKED - _NOTES)
    if not isinstance(schema.get("additionalProperties", True), bool):
        unknown.append("additionalProperties as a schema")
    if unknown:
        raise ValueError(f"unsupported in the schema at {at}: {', '.join(unknown)}")
    for key, value in schema.get("properties", {}).items():
        require_known(value, f"{at}.{key}")
    if "items" in schema:
        require_known(schema["items"], f"{at}[]")


def problems(value: Any, schema: dict, at: str = "$") -> list[str]:
    """What keeps a value from fitting a JSON schema, each with its place.

    Knows type, enum, minimum, maximum, minLength, maxLength, pattern, required,
    properties, additionalProperties (true or false) and items.  A reference to
    another call's result fits any schema.
    """
    if isinstance(value, dict) and value.keys() == {"$result"}:
        return []
    kinds = schema.get("type")
    kinds = [kinds] if isinstance(kinds, str) else kinds
    value = _plain(value)
    fits = (isinstance(value, _TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds or ())
    if kinds and not any(fits):
        return [f"{at}: not {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at}: not one of the listed values")
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{at}: out of range")
    if isinstance(value, str):
        if not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
            found.append(f"{at}: wrong length")
        if "pattern" in schema and not re.search(schema["pattern"], value):
            found.append(f"{at}: doesn't match the pattern")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{key}: missing" for key in schema.get("required", []) if key not in value]
        for key in sorted(value):
            if key in known:
                found += problems(value[key], known[key], f"{at}.{key}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{key}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, item in enumerate(value) for p in problems(item, schema["items"], f"{at}[{i}]")]
    return found


def _references(value: Any) -> list[str]:
    if isinstance(value, dict):
        if value.keys() == {"$result"} and isinstance(value["$result"], str):
            return [value["$result"]]
        value = list(value.values())
    return sorted({r for v in value for r in _references(v)}) if isinstance(value, list) else []


def _load(text: str | None) -> Any:
    """Parsed JSON; numbers that JSON doesn't have are refused."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no number of JSON")

    def number(digits: str) -> float:
        value = float(digits)
        return value if math.isfinite(value) else refuse(digits)

    return json.loads(text or "{}", parse_constant=refuse, parse_float=number)


def _checked(names: list, arguments: list, tools: dict[str, dict]) -> list[dict]:
    rows = []
    for name, text in zip(names, arguments):
        row: dict = {"canonical": None, "waits_for": [], "problems": []}
        try:
            value = _load(text)
            row["canonical"], row["waits_for"] = canonical(value), _references(value)
            row["problems"] = problems(value, tools[name]) if name in tools else ["unknown tool"]
        except (ValueError, RecursionError):
            row["problems"] = ["arguments are no JSON"]
        rows.append(row)
    return rows


def _settled(block: list[dict]) -> list[dict]:
    """The places of a block's calls, but for those that wait for a call without a place.

    Each entry is a call with one that it waits for, and that one's place if it is known.
    """
    places: dict[str, tuple] = {}
    unknown: Counter = Counter()
    waiting = defaultdict(list)
    for entry in block:
        id_, after = entry["call_id"], entry["after"]
        place = places.get(id_, (_turn(entry["turn"]), 0))
        if after is None:
            unknown[id_] += 1
            waiting[entry["for_id"]].append(id_)
        else:
            place = max(place, (_turn(after["turn"]), after["step"] + 1))
        places[id_] = place
    ready = [id_ for id_ in places if not unknown[id_]]
    for id_ in ready:  # grows as calls are settled
        turn, step = places[id_]
        for other in waiting[id_]:
            places[other] = max(places[other], (turn, step + 1))
            unknown[other] -= 1
            if not unknown[other]:
                ready.append(other)
    rows = ((id_, *places[id_]) for id_ in ready)
    return [{"call_id": i, "place": {"turn": None if turn == _NO_TURN else turn, "step": step}} for i, turn, step in rows]


def _turn(turn: int | None) -> float:
    return _NO_TURN if turn is None else turn


def _in_order(calls: DataFrame) -> DataFrame:
    """Add ``place`` (turn, step), each call after all it waits for, and ``missing``, ids that no call has.

    A call stands at its own turn unless it waits for a later one.  It gets its
    place once all it waits for have theirs.  Blocks of a conversation settle
    what they can by themselves and then learn the places found in others, until
    no block settles any more; the calls left are on a circle or wait for one.
    """
    own = F.struct(F.col("turn").cast("long").alias("turn"), F.lit(0).alias("step"))
    waits = calls.select("conv_id", "call_id", F.col("turn").cast("long").alias("turn"), F.explode("waits_for").alias("for_id"))
    known = calls.select("conv_id", F.col("call_id").alias("for_id"), F.when(F.size("waits_for") == 0, own).alias("after"), F.lit(True).alias("known"))
    # Nothing stands before an id that no call has.
    nothing = F.struct(F.lit(None).cast("long").alias("turn"), F.lit(-1).alias("step"))
    after = F.when(F.col("known"), F.col("after")).otherwise(nothing).alias("after")
    waits = waits.join(known, ["conv_id", "for_id"], "left").select("conv_id", "call_id", "turn", "for_id", after).checkpoint()

    @F.arrow_udf(f"array<struct<call_id:string,{_PLACE}>>")
    def settled(blocks: pa.Array) -> pa.Array:
        place = pa.struct([("turn", pa.int64()), ("step", pa.int32())])
        kind = pa.list_(pa.struct([("call_id", pa.string()), ("place", place)]))
        return pa.array([_settled(block) for block in blocks.to_pylist()], kind)

    missing = waits.where("after.step = -1").groupBy("conv_id", "call_id").agg(F.sort_array(F.collect_set("for_id")).alias("missing"))
    found = calls.where(F.size("waits_for") == 0).select("conv_id", "call_id", own.alias("place"))
    while not waits.isEmpty():
        blocks = waits.groupBy("conv_id", F.floor(F.col("turn") / _BLOCK)).agg(
            F.collect_list(F.struct("call_id", "turn", "for_id", "after")).alias("block")
        )
        new = blocks.select("conv_id", F.inline(settled("block"))).checkpoint()
        if new.isEmpty():
            break
        found = found.unionByName(new)
        others = new.select("conv_id", F.col("call_id").alias("for_id"), F.col("place").alias("found"))
        waits = (
            waits.join(new, ["conv_id", "call_id"], "left_anti")
            .join(others, ["conv_id", "for_id"], "left")
            .select("conv_id", "call_id", "turn", "for_id", F.coalesce("after", "found").alias("after"))
            .checkpoint()
        )
    return calls.join(found, ["conv_id", "call_id"], "left").join(missing, ["conv_id", "call_id"], "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row for each call id, and for each result that no call asked for.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text; null:
    none), ``results`` conv_id, call_id, turn and content; other columns are
    ignored.  Rows without conv_id or call_id can't be linked and are left out.
    Of rows with one id the first by turn counts, and ``n_rows`` says how many
    there were.  ``tools`` maps a tool's name to the schema of its arguments; a
    schema that can't be checked in full is refused.  A call that refers to an id
    without a call is invalid.

    Returns conv_id, call_id, turn and step (the order; null for calls that wait
    for each other or for such calls, and for results without a call), status (ok, invalid, no
    result, circular, no call), problems, n_rows, and call and result as chat
    messages in canonical JSON.
    """
    for name, schema in tools.items():
        require_known(schema, name)
    ship_package(calls.sparkSession)
    work_root(calls.sparkSession)

    @F.arrow_udf("struct<canonical:string,waits_for:array<string>,problems:array<string>>")
    def checked(names: pa.Array, arguments: pa.Array) -> pa.Array:
        kind = pa.struct([("canonical", pa.string()), ("waits_for", pa.list_(pa.string())), ("problems", pa.list_(pa.string()))])
        return pa.array(_checked(names.to_pylist(), arguments.to_pylist(), tools), kind)

    @F.arrow_udf("struct<call:string,result:string>")
    def messages(ids: pa.Array, names: pa.Array, arguments: pa.Array, contents: pa.Array) -> pa.Array:
        rows = []
        for id_, name, text, content in zip(*(x.to_pylist() for x in (ids, names, arguments, contents))):
            function = {"name": name, "arguments": text}
            call = {"role": "assistant", "tool_calls": [{"id": id_, "type": "function", "function": function}]}
            result = {"role": "tool", "tool_call_id": id_, "content": content}
            rows.append({"call": text and canonical(call), "result": None if content is None else canonical(result)})
        return pa.array(rows, pa.struct([("call", pa.string()), ("result", pa.string())]))

    keyed = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    first = F.min(F.struct("turn", "name", "arguments")).alias("first")
    unique = (
        calls.where(keyed)
        .groupBy("conv_id", "call_id")
        .agg(first, F.count(F.lit(1)).alias("n_rows"))
        .select("conv_id", "call_id", "first.*", "n_rows")
        .withColumn("checked", checked("name", "arguments"))
        .select("conv_id", "call_id", "turn", "name", "n_rows", "checked.*")
        .checkpoint()
    )
    answers = results.where(keyed).groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    status = (
        F.when(F.col("n_rows").isNull(), "no call")
        .when(F.size("problems") > 0, "invalid")
        .when(F.col("place").isNull(), "circular")
        .when(F.col("answer").isNull(), "no result")
        .otherwise("ok")
    )
    lost = F.transform(F.coalesce("missing", F.array().cast("array<string>")), lambda id_: F.concat(F.lit("no call "), id_))
    ordered = _in_order(unique).withColumn("problems", F.concat("problems", lost))
    linked = ordered.join(answers, ["conv_id", "call_id"], "full")
    content = F.when(F.col("answer").isNotNull(), F.coalesce("answer.content", F.lit("")))
    return linked.withColumn("message", messages("call_id", "name", "canonical", content)).select(
        "conv_id",
        "call_id",
        F.col("place.turn").alias("turn"),
        F.col("place.step").alias("step"),
        status.alias("status"),
        F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.col("message.call").alias("call"),
        F.col("message.result").alias("result"),
    )

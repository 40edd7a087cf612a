"""Chat transcripts with tool calls, linked, ordered, validated and in canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator
from graphlib import CycleError, TopologicalSorter
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {"string": str, "boolean": bool, "array": list, "object": dict, "null": type(None)}
_CHAT = "conv_id long, n_messages int, n_calls int, n_answered int, n_invalid int, n_orphans int, chat string"


def canonical(value: object) -> str:
    """JSON with sorted keys, no optional white space and characters as they are."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"), allow_nan=False)


def fits(value: object, schema: object) -> bool:
    """Whether a value keeps a JSON schema's type, enum, bounds, items, properties and required names."""
    if not isinstance(schema, dict):
        return schema is not False
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    is_kind = lambda kind: (
        number and (kind == "number" or value == int(value)) if kind in ("number", "integer") else isinstance(value, _TYPES.get(kind, ()))
    )
    if kinds and not any(is_kind(k) for k in kinds):
        return False
    if "enum" in schema and canonical(value) not in [canonical(v) for v in schema["enum"]]:
        return False
    if number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return False
    if isinstance(value, list):
        return all(fits(v, schema.get("items", True)) for v in value)
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        return set(schema.get("required", [])) <= set(value) and all(fits(v, known.get(k, others)) for k, v in value.items())
    return True


def keeps(value: object, schema: object) -> bool:
    """Whether a value fits a schema; nothing fits a schema that makes no sense."""
    try:
        return fits(value, schema)
    except (ArithmeticError, AttributeError, RecursionError, TypeError, ValueError):
        return False


def _schema(text: str | None) -> object:
    """A tool's schema; unreadable text lets nothing pass."""
    try:
        return json.loads(text or "{}")
    except (ValueError, RecursionError):
        return False


def _arguments(text: str | None) -> tuple[object, bool]:
    """Parsed arguments, and whether they could be parsed; unreadable text stays a string."""
    try:
        value = json.loads(text or "{}")
        canonical(value).encode()
        return value, True
    except (ValueError, RecursionError):
        return text, False


def _referred(value: object) -> Iterator[str]:
    """Ids of calls whose result an argument uses, written as ``{"result_of": id}``."""
    if isinstance(value, dict):
        if isinstance(value.get("result_of"), str):
            yield value["result_of"]
        for v in value.values():
            yield from _referred(v)
    elif isinstance(value, list):
        for v in value:
            yield from _referred(v)


def _ordered(rows: list[dict]) -> list[dict]:
    """Messages by turn, but results after their calls and calls after results they use.

    Dependencies that run in a circle cannot be kept; the messages then stay in turn order.
    """
    calls = {r["call_id"]: i for i, r in reversed(list(enumerate(rows))) if r["is_call"]}
    answers: dict[str, list[int]] = {}
    for i, r in enumerate(rows):
        if r["answers"]:
            answers.setdefault(r["call_id"], []).append(i)
    before = {i: set() for i in range(len(rows))}
    for i, r in enumerate(rows):
        if r["answers"]:
            before[i].add(calls[r["call_id"]])
        elif r["is_call"]:
            for other in _referred(r["parsed"]):
                before[i].update(answers.get(other, []))
    sorter, order = TopologicalSorter(before), []
    try:
        sorter.prepare()
    except CycleError:
        return rows
    ready = sorted(sorter.get_ready())
    while ready:
        order.append(ready.pop(0))
        sorter.done(order[-1])
        ready = sorted([*ready, *sorter.get_ready()])
    return [rows[i] for i in order]


def _format(schemas: dict[str, object]):
    def chat(conv_id: int, rows: list[dict]) -> tuple:
        for r in rows:
            r["parsed"], readable = _arguments(r["arguments"]) if r["is_call"] else (None, True)
            r["valid"] = readable and r["name"] in schemas and keeps(r["parsed"], schemas[r["name"]]) if r["is_call"] else True
        messages = []
        for r in _ordered(rows):
            message = {"role": r["role"] or "", "content": r["text"] or ""}
            if r["is_call"]:
                message["call"] = {"id": r["call_id"], "name": r["name"] or "", "arguments": r["parsed"], "valid": r["valid"]}
            elif r["is_result"]:
                message |= {"call_id": r["call_id"], "linked": r["answers"]}
            messages.append(message)
        return (
            conv_id, len(rows), sum(r["is_call"] for r in rows), len({r["call_id"] for r in rows if r["answers"]}),
            sum(not r["valid"] for r in rows), sum(r["is_result"] and not r["answers"] for r in rows), canonical(messages),
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (r for batch in batches for r in batch.astype(object).where(batch.notna(), None).to_dict("records"))
        out = []
        for conv_id, rows in groupby(records, key=lambda r: r["conv_id"]):
            out.append(chat(conv_id, list(rows)))
            if len(out) == 1000:
                yield pd.DataFrame(out, columns=_names())
                out = []
        yield pd.DataFrame(out, columns=_names())

    return run


def _names() -> list[str]:
    return [c.split()[0] for c in _CHAT.split(", ")]


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per conversation: its messages in canonical JSON, and counts of calls.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``name`` and
    ``arguments`` (JSON text). A row with a ``call_id`` is a result if its role is ``tool``,
    else a call. Results are joined to calls by conversation and id; of calls with the same id
    the first counts. A result without a call stays at its turn as not linked. ``tools``
    (``name``, ``parameters`` as a JSON schema) lists what may be called and is small, as it
    is part of every prompt; unknown tools, unreadable arguments or schemas and arguments that
    break the schema make a call invalid, which keeps it but marks it. NULL texts and roles are empty;
    rows with equal turns are ordered by role, id and text.
    """
    schemas = {r["name"]: _schema(r["parameters"]) for r in tools.where("name is not null").collect()}
    rows = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text", "call_id", "name", "arguments",
        (F.col("call_id").isNotNull() & F.col("role").eqNullSafe("tool")).alias("is_result"),
        (F.col("call_id").isNotNull() & ~F.col("role").eqNullSafe("tool")).alias("is_call"),
    )
    calls = rows.where("is_call").select("conv_id", "call_id", F.lit(True).alias("answers"), F.lit(True).alias("is_result")).distinct()
    linked = rows.join(calls, ["conv_id", "call_id", "is_result"], "left").withColumn("answers", F.coalesce("answers", F.lit(False)))
    ordered = linked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "call_id", "text", "arguments")
    return ordered.mapInPandas(_format(schemas), _CHAT)

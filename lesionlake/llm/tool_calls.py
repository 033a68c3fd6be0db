"""Format chat logs for training: link tool calls to their results, then sort, validate and serialise them as JSON.

The input has one row per turn: `conv_id`, `turn`, `role`, `text`. Assistant text may contain any number of calls:

    <tool_call>{"id": "b", "name": "fetch", "arguments": {...}, "depends_on": ["a"]}</tool_call>

A result is a `tool` turn with the text `{"id": "b", "content": ...}` and may arrive any number of turns later.
Calls, results and dependencies are hash-joined on conversation and call id, so linking never has to load a whole
conversation into memory.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lesionlake.execution import OUTPUT_BATCH_BYTES
from lesionlake.llm.corpus import text_or_empty
from lesionlake.llm.json_values import (
    MaxDepthError,
    to_canonical_json,
    check_schema_supported,
    parse_json,
    iter_violations,
)
from lesionlake.llm.words import configure_python_workers
from lesionlake.operators.joins import lookup_join
from lesionlake.workspace import materialize

ROLES = ("system", "user", "assistant", "tool")

_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_RANGE_BYTES = 96
_RECORD_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("first_turn", pa.int64()),
        ("n_messages", pa.int64()),
        ("n_calls", pa.int64()),
        ("n_linked", pa.int64()),
        ("valid", pa.bool_()),
        ("problems", pa.list_(pa.string())),
        ("json", pa.string()),
        ("part", pa.int64()),
    ]
)


def format_chats(
    turns: DataFrame, tool_schemas: Mapping[str, Mapping], part_bytes: int | None = None
) -> DataFrame:
    """Return one record per conversation, regardless of length. `tool_schemas` maps tool names to JSON schemas.

    `json` contains the `messages` as canonical JSON. Each message's calls are sorted topologically, with ties in
    source order, and their results directly follow the message in the same order. A record is `valid` if `problems`
    is empty. Problems include malformed, duplicate, cyclic and unanswered calls, dependencies on unknown or later
    calls, unknown tools, argument schema violations, and early, duplicate or orphaned results. JSON nested too
    deeply to validate is reported as a separate problem and kept as raw text.

    `part` is null unless `part_bytes` is set and the conversation's text exceeds it. Such a conversation is split into
    several records built by separate tasks; concatenating their messages in `part` order gives the unsplit result.

    Exact duplicate rows are deduplicated; nothing else is dropped or truncated. If calls or results share an id, the
    first is linked and the rest stay in place. Null text is treated as empty. Null or unknown roles are reported as
    problems, as are distinct rows with the same turn number, which are ordered by message hash. A row with a null
    `conv_id` or `turn` becomes its own unlinked record. Other columns are ignored, and empty input gives no records.
    """
    for schema in tool_schemas.values():
        check_schema_supported(schema)
    configure_python_workers(turns.sparkSession)

    def serialise_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for record in _build_records(
            (part for batch in batches for part in batch.to_pylist()), tool_schemas
        ):
            rows.append(record.row())
            n_bytes += len(rows[-1]["json"])
            if n_bytes >= OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    section_key = F.expr(
        "if(conv_id IS NULL OR turn IS NULL, xxhash64(turn, message), part)"
    )
    parts = _add_part_numbers(_link_message_parts(turns), turns, part_bytes)
    parts = parts.withColumn("section", section_key).repartition("conv_id", "section")
    sorted_parts = parts.sortWithinPartitions(
        "conv_id", "section", "turn", "message", "kind", "slot", "id"
    )
    return sorted_parts.mapInArrow(serialise_records, from_arrow_schema(_RECORD_SCHEMA))


def topological_sort(dependencies: Sequence[set[int]]) -> tuple[list[int], list[int]]:
    """Topologically sort nodes 0 to n - 1, breaking ties by index. Return (sorted nodes, nodes blocked by a cycle)."""
    in_degrees = [len(predecessors) for predecessors in dependencies]
    dependents = defaultdict(list)
    for node, predecessors in enumerate(dependencies):
        for predecessor in predecessors:
            dependents[predecessor].append(node)
    ready = [node for node, degree in enumerate(in_degrees) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degrees[node] -= 1
            if not in_degrees[node]:
                heapq.heappush(ready, node)
    return order, [node for node, degree in enumerate(in_degrees) if degree]


def _link_message_parts(turns: DataFrame) -> DataFrame:
    """Split messages into one row per part, with a `kind` of text, call, dependency or result.

    Parts with an `id` are joined to the position of the first call with that id. That call receives the first result.
    """
    messages = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        text_or_empty(),
    ).withColumns({"message": F.xxhash64("role", "text"), "slot": F.lit(0)})
    message_keys = ["conv_id", "turn", "message"]
    is_assistant = F.col("role") == "assistant"

    content = F.when(
        is_assistant, F.regexp_replace("text", _TOOL_CALL_PATTERN, "")
    ).otherwise(F.col("text"))
    texts = messages.where("NOT role <=> 'tool'").withColumns(
        {"kind": F.lit("text"), "text": content}
    )
    calls = (
        messages.where(is_assistant)
        .select(
            *message_keys,
            F.posexplode(F.regexp_extract_all("text", F.lit(_TOOL_CALL_PATTERN))).alias(
                "slot", "text"
            ),
        )
        .withColumn(
            "header", F.from_json("text", "id STRING, depends_on ARRAY<STRING>")
        )
    )
    dependencies = calls.selectExpr(
        *message_keys,
        "slot",
        "'dependency' AS kind",
        "explode(header.depends_on) AS id",
    )
    calls = calls.selectExpr(
        *message_keys, "slot", "'call' AS kind", "header.id", "text"
    )
    results = messages.where("role = 'tool'").selectExpr(
        *message_keys,
        "slot",
        "'result' AS kind",
        "from_json(text, 'id STRING').id AS id",
        "text",
    )

    join_key = F.struct("conv_id", F.when(F.isnotnull("turn"), F.col("id")).alias("id"))
    first_occurrences = (
        calls.union(results)
        .dropna(subset=["conv_id", "turn", "id"])
        .groupBy(join_key.alias("link"))
        .agg(
            F.expr(
                "min(struct(turn, message, slot)) FILTER (WHERE kind = 'call') AS asked"
            ),
            F.expr(
                "min(struct(turn, message, text)) FILTER (WHERE kind = 'result') AS answer"
            ),
        )
    )
    joined_df = lookup_join(
        _union_by_name(calls, results, dependencies),
        join_key,
        first_occurrences.hint("shuffle_hash"),
        "link",
    )
    is_linked_result = "kind = 'result' AND asked IS NOT NULL AND answer.turn = turn AND answer.message = message"
    tool_parts = (
        joined_df.where(f"NOT ({is_linked_result})")
        .withColumn(
            "is_first", F.expr("kind = 'call' AND asked = struct(turn, message, slot)")
        )
        .selectExpr(
            *calls.columns,
            "is_first",
            "asked.turn AS call_turn",
            "asked.turn = turn AND asked.message = message AS called_here",
            "if(is_first, answer.turn, NULL) AS result_turn",
            "if(is_first, answer.text, NULL) AS result",
        )
    )
    return _union_by_name(texts, tool_parts)


def _add_part_numbers(
    df: DataFrame, turns: DataFrame, part_bytes: int | None
) -> DataFrame:
    """Add a `part` column that buckets conversations larger than `part_bytes` into equal-width turn ranges."""
    if part_bytes is None:
        return df.withColumn("part", F.lit(None).cast("long"))
    turn = F.col("turn").cast("double")
    n_parts = F.ceil(F.sum(F.octet_length(text_or_empty())) / part_bytes)
    turn_ranges = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.min(turn).alias("lowest"),
        F.max(turn).alias("highest"),
        n_parts.alias("n_parts"),
    )
    oversized_df = materialize(turn_ranges.where("n_parts > 1 AND conv_id IS NOT NULL"))
    part_number = F.expr(
        "floor((turn - lowest) / (highest - lowest + 1) * n_parts) AS part"
    )
    estimated_bytes = _RANGE_BYTES * oversized_df.count()
    return lookup_join(
        df, F.col("conv_id"), oversized_df, "conv_id", estimated_bytes
    ).select(*df.columns, part_number)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_records(
    parts: Iterator[dict], tool_schemas: Mapping[str, Mapping]
) -> Iterator[_ChatRecord]:
    distinct_parts = (part for part, _ in groupby(parts))
    for (conv_id, part_number, _), section in groupby(
        distinct_parts, itemgetter("conv_id", "part", "section")
    ):
        record = _ChatRecord(conv_id, part_number, tool_schemas)
        for (turn, _), message_parts in groupby(section, itemgetter("turn", "message")):
            record.add(turn, list(message_parts))
        yield record


@dataclass
class _ChatRecord:
    conv_id: int | None
    part: int | None
    tools: Mapping[str, Mapping]
    turns: list[int | None] = field(default_factory=list)
    messages: list[dict] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)
    n_calls: int = 0
    n_linked: int = 0

    def row(self) -> dict:
        counts = (len(self.messages), self.n_calls, self.n_linked)
        json_text = to_canonical_json(
            {"conv_id": self.conv_id, "messages": self.messages}
        )
        values = (
            self.conv_id,
            self.turns[0],
            *counts,
            not self.problems,
            self.problems,
            json_text,
            self.part,
        )
        return dict(zip(_RECORD_SCHEMA.names, values))

    def add(self, turn: int | None, parts: list[dict]) -> None:
        """Append a message built from `parts`. The last part is either the message text or an unlinked result."""
        self.turns.append(turn)
        if self.conv_id is None or turn is None:
            self._report("unplaced")
        elif self.turns[-2:] == [turn, turn]:
            self._report("repeated_turn")

        *tool_parts, body = parts
        if body["kind"] == "result":
            self._report(
                "orphan_result" if body["call_turn"] is None else "repeated_result",
                body["id"],
            )
            self._add_result(body["id"], body["text"])
            return
        if body["role"] not in ROLES:
            self._report("unknown_role")
        message = {
            "role": body["role"],
            "content": body["text"].strip() if tool_parts else body["text"],
        }
        self.messages.append(message)
        if tool_parts:
            message["tool_calls"] = [
                self._add_call(call) for call in self._ordered_calls(tool_parts)
            ]

    def _ordered_calls(self, tool_parts: list[dict]) -> list[dict]:
        calls = [part for part in tool_parts if part["kind"] == "call"]
        slot_by_id = {call["id"]: call["slot"] for call in calls if call["is_first"]}
        dependencies = [set() for _ in calls]
        for dependency in tool_parts[len(calls) :]:
            if dependency["called_here"]:
                dependencies[dependency["slot"]].add(slot_by_id[dependency["id"]])
            elif dependency["call_turn"] is None:
                self._report("unknown_dependency", dependency["id"])
            elif dependency["call_turn"] >= dependency["turn"]:
                self._report("later_dependency", dependency["id"])
        sorted_slots, blocked_slots = topological_sort(dependencies)
        for slot in blocked_slots:
            self._report("cyclic_dependency", calls[slot]["id"])
        return [calls[slot] for slot in sorted_slots + blocked_slots]

    def _add_call(self, call: dict) -> dict:
        """Append the call's result as a message if it has one, validate the call, and return its `tool_calls` entry."""
        self.n_calls += 1
        if call["result"] is not None:
            self.n_linked += 1
            self._add_result(call["id"], call["result"])
            if call["result_turn"] <= call["turn"]:
                self._report("early_result", call["id"])
        else:
            is_duplicate = call["call_turn"] is not None and not call["is_first"]
            self._report(
                "repeated_call" if is_duplicate else "unanswered_call", call["id"]
            )

        try:
            body = parse_json(call["text"])
            schema, arguments = self.tools.get(body["name"]), body.get("arguments", {})
            arguments = (
                parse_json(arguments) if isinstance(arguments, str) else arguments
            )
        except (ValueError, TypeError, KeyError) as exc:
            self._report(
                "too_deep" if isinstance(exc, MaxDepthError) else "malformed_call",
                call["id"],
            )
            return {"id": call["id"], "raw": call["text"]}
        dependency_ids = [] if body.get("depends_on") is None else body["depends_on"]
        if not (
            isinstance(dependency_ids, list)
            and all(type(dep_id) in (str, int) for dep_id in dependency_ids)
        ):
            self._report("malformed_call", call["id"], "depends_on is no list of ids")
        if schema is None:
            self._report("unknown_tool", call["id"])
        for violation in iter_violations(arguments, schema or True):
            self._report("invalid_arguments", call["id"], violation)
        return body | {"id": call["id"], "arguments": arguments}

    def _add_result(self, call_id: str | None, text: str) -> None:
        try:
            body = parse_json(text)
            fields = {"content": body["content"]} | {
                name: value for name, value in body.items() if name != "id"
            }
        except (ValueError, TypeError, KeyError) as exc:
            fields = {"content": text}
            self._report(
                "too_deep" if isinstance(exc, MaxDepthError) else "malformed_result",
                call_id,
            )
        self.messages.append(fields | {"role": "tool", "tool_call_id": call_id})

    def _report(self, problem: str, *details: str | None) -> None:
        self.problems.append(
            ": ".join([f"{problem} in turn {self.turns[-1]}", *filter(None, details)])
        )

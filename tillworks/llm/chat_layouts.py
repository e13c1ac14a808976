"""Normalize instruction and chat data to canonical turns, detecting each record's layout by schema fingerprint.

A record's fingerprint is a hash of its nested field paths, excluding paths that no layout declares, such as ids and
scores. Each layout declares the fingerprints it matches and how its fields map to turns, so a record that mixes
fields from several layouts is reported rather than partially converted. Everything runs per row using Spark built-in
functions, without a shuffle.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    lit,
    nullif,
    sha2,
    struct,
    transform,
    try_variant_get,
    when,
)

from tillworks.llm.columns import let, expand_struct
from tillworks.operators.frames import quoted, aggregate_by

# Fields nested deeper than this are ignored when collecting paths.
MAX_DEPTH = 6

# Breadth-first traversal that collects the distinct paths of all non-null values in the variant ``parsed``.
_CHILDREN = """filter(flatten(transform(walk.level, node -> coalesce(
    transform(map_entries(try_cast(node.value AS MAP<STRING, VARIANT>)),
        field -> named_struct('path', concat_ws('.', node.path, field.key), 'value', field.value)),
    transform(try_cast(node.value AS ARRAY<VARIANT>),
        element -> named_struct('path', concat_ws('', node.path, '[]'), 'value', element)),
    array()))), child -> child.value IS NOT NULL AND NOT is_variant_null(child.value))"""
_TRAVERSAL_STEP = (
    "named_struct('level', children, 'paths', array_union(walk.paths, children.path))"
)
_FIELD_PATHS = f"""aggregate(
    sequence(1, {MAX_DEPTH}),
    named_struct(
        'level', array(named_struct('path', string(NULL), 'value', parsed)), 'paths', cast(array() AS ARRAY<STRING>)),
    (walk, depth) -> {let("children", _CHILDREN, _TRAVERSAL_STEP)}).paths"""


@dataclass(frozen=True)
class Turn:
    """Maps fields to one fixed-role turn, joining non-empty values with blank lines. Omitted if all fields are null."""

    role: str
    fields: Sequence[str]

    def read(self, record: Column) -> Column:
        texts = [_get_variant_field(record, path, "STRING") for path in self.fields]
        turn = _make_turn(
            lit(self.role),
            concat_ws("\n\n", *(when(text != "", text) for text in texts)),
        )
        return array_compact(F.array(when(coalesce(*texts).isNotNull(), turn)))


@dataclass(frozen=True)
class Messages:
    """Maps each message in an array to a turn, optionally renaming roles.

    Message content is either a string or a list of parts with a ``text`` field. ``calls`` lists the fields that hold
    a message's tool calls; each is appended to the text as one line of JSON.
    """

    array: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)
    calls: Sequence[str] = ()

    def read(self, record: Column) -> Column:
        def convert_message(message: Column) -> Column:
            role = _get_variant_field(message, self.role, "STRING")
            mapped_roles = (
                when(role == source_role, canonical_role)
                for source_role, canonical_role in self.renamed.items()
            )
            joined_parts = array_join(
                _get_variant_field(message, self.text, "ARRAY<STRUCT<text: STRING>>")[
                    "text"
                ],
                "",
            )
            text = coalesce(
                joined_parts, _get_variant_field(message, self.text, "STRING")
            )
            tool_calls = (
                nullif(_get_variant_field(message, path, "STRING"), lit("[]"))
                for path in self.calls
            )
            return _make_turn(
                coalesce(*mapped_roles, role),
                array_join(array_remove(F.array(text, *tool_calls), ""), "\n"),
            )

        return transform(
            coalesce(
                _get_variant_field(record, self.array, "ARRAY<VARIANT>"), F.array()
            ),
            convert_message,
        )


@dataclass(frozen=True)
class Exchanges:
    """Maps each pair in an array to a user turn and an assistant turn."""

    array: str

    def read(self, record: Column) -> Column:
        def convert_pair(pair: Column) -> Column:
            return F.array(
                _make_turn(lit("user"), get(pair, 0)),
                _make_turn(lit("assistant"), get(pair, 1)),
            )

        return flatten(
            transform(
                coalesce(
                    _get_variant_field(record, self.array, "ARRAY<ARRAY<STRING>>"),
                    F.array(),
                ),
                convert_pair,
            )
        )


@dataclass(frozen=True)
class Layout:
    """A record format: required and optional paths, such as ``data.messages[].role``, and ordered turn mappings."""

    name: str
    required: Sequence[str]
    optional: Sequence[str]
    turns: Sequence[Turn | Messages | Exchanges]

    def fingerprints(self) -> Iterator[str]:
        for subset_size in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, subset_size):
                yield hashlib.sha256(
                    "\n".join(sorted([*self.required, *optional_paths])).encode()
                ).hexdigest()

    def read(self, record: Column) -> Column:
        return concat(*(source.read(record) for source in self.turns))


_SYSTEM = Turn("system", ["system", "system_prompt"])
_CALLS = ("tool_calls", "function_call")

# Layouts of common public dataset formats.
LAYOUTS = (
    Layout(
        "messages",
        required=["messages[].role"],
        optional=["messages[].content", "system", "prompt"],
        turns=[_SYSTEM, Messages("messages", "role", "content", calls=_CALLS)],
    ),
    Layout(
        "speakers",
        required=["conversations[].from"],
        optional=["conversations[].value", "system"],
        turns=[
            _SYSTEM,
            Messages(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction_output",
        required=["instruction", "output"],
        optional=["input", "system", "history"],
        turns=[
            _SYSTEM,
            Exchanges("history"),
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "instruction_response",
        required=["instruction", "response"],
        optional=["context", "system"],
        turns=[
            _SYSTEM,
            Turn("user", ["instruction", "context"]),
            Turn("assistant", ["response"]),
        ],
    ),
    Layout(
        "prompt_completion",
        required=["prompt", "completion"],
        optional=["system"],
        turns=[_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "prompt_messages",
        required=["prompt", "prompt[].role", "completion", "completion[].role"],
        optional=[],
        turns=[
            Messages(array, "role", "content", calls=_CALLS)
            for array in ("prompt", "completion")
        ],
    ),
    Layout(
        "question_answer",
        required=["question", "answer"],
        optional=["context", "system_prompt"],
        turns=[
            _SYSTEM,
            Turn("user", ["context", "question"]),
            Turn("assistant", ["answer"]),
        ],
    ),
    Layout(
        "question_response",
        required=["question", "response"],
        optional=["system_prompt"],
        turns=[_SYSTEM, Turn("user", ["question"]), Turn("assistant", ["response"])],
    ),
)


def normalize_turns(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse ``record_col`` and add ``paths``, ``fingerprint``, ``layout`` and ``turns`` (``role`` and ``text``).

    A record is a JSON string, a variant or a struct, such as ``struct(*)`` of a typed table. Null fields are treated
    as missing, and a null message role or text as empty. Null, malformed and unrecognized records are kept with null
    ``layout`` and ``turns``; use :func:`count_records_by_layout` to inspect them. Spark's parser also treats JSON as
    malformed if it contains a string of over 20 million characters. All rows and all other columns are preserved.
    """
    fingerprints = [
        fingerprint for layout in layouts for fingerprint in layout.fingerprints()
    ]
    if len(set(fingerprints)) < len(fingerprints):
        raise ValueError("two layouts answer for the same field paths")
    known_paths = lit(
        sorted(
            {
                path
                for layout in layouts
                for path in (*layout.required, *layout.optional)
            }
        )
    )

    def add_fingerprint(record_info: Column) -> Column:
        return record_info.withField(
            "fingerprint",
            sha2(
                array_join(array_intersect(known_paths, record_info.paths), "\n"), 256
            ),
        )

    def apply_layout(record_info: Column) -> Column:
        conditions = [
            (layout, record_info.fingerprint.isin(*layout.fingerprints()))
            for layout in layouts
        ]
        return struct(
            record_info.paths.alias("paths"),
            record_info.fingerprint.alias("fingerprint"),
            coalesce(
                *(when(is_match, layout.name) for layout, is_match in conditions)
            ).alias("layout"),
            coalesce(
                *(
                    when(is_match, layout.read(record_info.parsed))
                    for layout, is_match in conditions
                )
            ).alias("turns"),
        )

    record_info_sql = f"named_struct('parsed', parsed, 'paths', {_FIELD_PATHS})"
    record_info_array = F.array(
        expr(let("parsed", _as_variant(records, record_col), record_info_sql))
    )
    return expand_struct(
        records,
        transform(transform(record_info_array, add_fingerprint), apply_layout)[0],
    )


def count_records_by_layout(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` per fingerprint and layout, including the full ``paths`` of one example record."""
    normalized = normalize_turns(records, record_col, layouts)
    return aggregate_by(
        normalized,
        ["fingerprint", "layout"],
        records="count(*)",
        paths="max(sort_array(paths))",
    )


def _as_variant(records: DataFrame, record_col: str) -> str:
    quoted_name = quoted(record_col)
    type_name = records.select(quoted_name).schema[0].dataType.typeName()
    if type_name == "variant":
        return quoted_name
    return (
        f"to_variant_object({quoted_name})"
        if type_name in ("struct", "map")
        else f"try_parse_json({quoted_name})"
    )


def _get_variant_field(variant: Column, path: str, data_type: str) -> Column:
    return try_variant_get(variant, f"$.{path}", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )

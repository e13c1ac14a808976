"""Rendering canonical turns as training text with a loss mask, reversibly and with built-in functions only."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from tillworks.llm.columns import wrap_row, let, unwrap_row
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.operators.joins import lookup
from tillworks.operators.ranking import with_rank
from tillworks.sources.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    r"""A turn reads ``{turn_start}{role}\n{text}{turn_end}\n``.

    Control strings begin with ``<|``. Inside a text, one more backslash is put between a ``<`` and a ``|`` that have
    only backslashes, or nothing, between them. No text can then forge a turn, and all other text stays as it is.
    Roles are percent-encoded, which leaves the usual ones alone.

    Attributes:
        trained_roles: the roles whose texts lie under the loss mask.
        train_on_turn_end: also put their end markers under it, so that a model learns to stop.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        markers = {self.turn_start, self.turn_end}
        if len(markers) < 2 or not all(
            re.fullmatch(r"<\|\w+\|>", marker) for marker in markers
        ):
            raise ValueError("the two markers must differ and have the form <|name|>")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, r"<(\\*\|)", r"<\\$1")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"<\\(\\*\|)", "<$1")

    def read_turns(self, formatted: Column) -> Column:
        """The turns that a formatted text was made from."""

        def read(piece: Column) -> Column:
            role = substring_index(piece, "\n", 1)
            text = substr(substring_index(piece, self.turn_end, 1), length(role) + 2)
            return struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_start)), ""), read
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """The unescaped text of each span of the loss mask."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substr(formatted, span.start + 1, span["length"])
            ),
        )


def format_chats(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (``start`` from 0 and ``length``, in code points) to rows with ``turns``.

    A null role or text counts as empty. No turns give an empty text, and null turns give nulls. Every trained turn
    has a span, also an empty one. All rows come out, with all columns of other names.
    """

    def rendered(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        head = concat(lit(template.turn_start), url_encode(role), lit("\n"))
        trained = role.isin(*template.trained_roles)
        return struct(
            head.alias("head"),
            template.escape(text).alias("body"),
            trained.alias("trained"),
        )

    tail = template.turn_end + "\n"
    ends = _running_totals(
        f"transform(pieces, piece -> length(piece.head) + length(piece.body) + {len(tail)})"
    )
    span = f"""named_struct(
        'start', stop - {len(tail)} - length(piece.body),
        'length', length(piece.body) + {len(template.turn_end) if template.train_on_turn_end else 0})"""
    return unwrap_row(
        wrap_row(chats, pieces=transform("turns", rendered)),
        formatted=array_join(
            transform(
                "pieces", lambda piece: concat(piece.head, piece.body, lit(tail))
            ),
            "",
        ),
        loss_spans=f"array_compact(zip_with(pieces, {ends}, (piece, stop) -> IF(piece.trained, {span}, NULL)))",
    )


def collect_turns(rows: DataFrame, turns_per_part: int = 512) -> DataFrame:
    """Gather a table with a row per turn (``conv_id``, ``turn``, ``role``, ``text``) into arrays of ``turns``.

    A conversation with more than ``turns_per_part`` turns comes out in several rows, numbered from 0 in ``part``,
    with their number in ``parts``. So no task holds an endless conversation, and nothing is lost: the parts' formatted
    texts, put together, are that of the whole.

    Null roles and texts become empty. Turns are ordered by number, nulls last, then by role and text. Repeated rows
    stay, and rows with a null id form one conversation. Other columns are not read.
    """
    turns = project(
        rows,
        "turn",
        chat="struct(conv_id)",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
    )
    sizes = aggregate_by(turns, ["chat"], parts=f"ceil(count(*) / {turns_per_part})")
    long = materialize(sizes.filter("parts > 1"))
    branches = [
        with_columns(turns.join(long, "chat", "left_anti"), part="0L", parts="1L")
    ]
    if not long.isEmpty():
        ranked = with_rank(
            turns.join(long, "chat"), "chat", ["turn", "role", "text"], "place"
        )
        placed = lookup(
            ranked, aggregate_by(ranked, ["chat"], first_place="min(place)"), ["chat"]
        )
        branches.append(
            with_columns(placed, part=f"(place - first_place) DIV {turns_per_part}")
        )

    in_order = (
        "sort_array(collect_list(struct(isnull(turn) AS unnumbered, turn, role, text)))"
    )
    gathered = f"transform({in_order}, entry -> named_struct('role', entry.role, 'text', entry.text))"
    return union_by_name(
        aggregate_by(
            branch, ["chat.conv_id AS conv_id", "part", "parts"], turns=gathered
        )
        for branch in branches
    )


def _running_totals(numbers: str) -> str:
    """SQL for an array's running totals. Each pass doubles every sum's reach; appending would be quadratic."""
    doubling = """aggregate(
        sequence(0, int(log2(greatest(array_size(numbers) - 1, 1)))),
        numbers,
        (sums, bit) -> transform(sums, (total, place) -> total + coalesce(get(sums, place - shiftleft(1, bit)), 0)))"""
    return let("numbers", numbers, doubling)

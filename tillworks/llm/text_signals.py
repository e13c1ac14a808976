"""Counts that tell prose from junk, computed within each row by built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillworks.llm.columns import let, expand_struct

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_SYMBOL_PATTERN = "r'[#*$%&|<>]+'"


def with_signals(docs: DataFrame) -> DataFrame:
    """Add five counts of each whole ``text``. Words are the runs between ASCII white space; a null text has none.

    * ``n_words``, and ``word_chars``, the code points in them.
    * ``n_symbols``: the characters among ``#*$%&|<>``.
    * ``n_dup_lines``: the lines with a word that equal an earlier line.
    * ``n_repeat_words``: the words inside any run of three that the text has more than once.

    All rows and all columns of other names pass through.
    """
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {_WORD_PATTERN})"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"octet_length(text) - octet_length(regexp_replace(text, {_SYMBOL_PATTERN}, ''))",
        "n_dup_lines": let("lines", lines, "size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": _count_repeated_words(),
    }
    fields = ", ".join(f"'{name}', bigint({sql})" for name, sql in counts.items())
    signals = let(
        "words",
        f"regexp_extract_all(text, {_WORD_PATTERN}, 0)",
        f"named_struct({fields})",
    )
    return expand_struct(docs, expr(let("text", "coalesce(text, '')", signals)))


def _count_repeated_words() -> str:
    """SQL over ``words`` that takes O(n log n) steps.

    Each run's hash and position are packed into one number. Sorting these is cheap and leaves few suspects, those
    with a neighbour of equal hash. Only they are then sorted and compared as text.
    """
    packed = """sort_array(transform(
        sequence(0, size(words) - 3), at -> shiftleft(xxhash64(words[at], words[at + 1], words[at + 2]), 32) | at))"""
    suspects = let(
        "keys", packed, _filter_adjacent_duplicates("keys", "shiftright({}, 32)")
    )
    runs = f"""sort_array(transform(transform({suspects}, key -> int(key & {2**31 - 1})),
        at -> named_struct('run', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'at', at)))"""
    starts = let("runs", runs, _filter_adjacent_duplicates("runs", "{}.run") + ".at")
    advances = (
        "transform(starts, (start, place) -> least(3, get(starts, place + 1) - start))"
    )
    covered = let(
        "starts",
        f"sort_array({starts})",
        f"aggregate({advances}, 0, (total, advance) -> total + advance)",
    )
    return f"IF(size(words) > 3, {covered}, 0)"


def _filter_adjacent_duplicates(array: str, key: str) -> str:
    own, before, after = map(
        key.format, ["entry", f"get({array}, place - 1)", f"get({array}, place + 1)"]
    )
    return f"filter({array}, (entry, place) -> {own} = {before} OR {own} = {after})"

r"""Chat template for serialising conversations to text and parsing them back.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANSWER]Hi</s>[ROLE]tool[TURN]42[/TURN]

Control strings in message text are escaped with a backslash after their first character, as in `<\/s>`. Already
escaped control strings get an additional backslash, which makes escaping reversible. All other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    zip_with,
)

ASSISTANT = "assistant"
BOS_TOKEN = "<s>"

_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_END_TURN = "[/TURN]"
_OPENERS, _CLOSERS = (
    list(delimiters) for delimiters in zip(*_ROLE_DELIMITERS.values())
)

CONTROL_STRINGS = (BOS_TOKEN, *_OPENERS, *_CLOSERS, _ROLE, _TURN, _END_TURN)


def escape(text: Column) -> Column:
    return regexp_replace(text, _control_start_pattern(), r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_control_start_pattern()})\\", "$1")


def opener(role: Column) -> Column:
    """Return a turn's opening delimiter. Roles without a dedicated delimiter use `[ROLE]name[TURN]`."""
    return coalesce(
        _map_value(role, list(_ROLE_DELIMITERS), _OPENERS),
        concat(lit(_ROLE), escape(role), lit(_TURN)),
    )


def closing_delimiter(role: Column) -> Column:
    return coalesce(_map_value(role, list(_ROLE_DELIMITERS), _CLOSERS), lit(_END_TURN))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with its `role` and unescaped `text`."""
    opening_pattern = "|".join(
        [*map(re.escape, _OPENERS), f"{re.escape(_ROLE)}.*?{re.escape(_TURN)}"]
    )
    closing_pattern = "|".join(map(re.escape, [*_CLOSERS, _END_TURN]))
    pattern = lit(f"(?s)({opening_pattern})(.*?)(?:{closing_pattern})")

    def parse_turn(delimiter: Column, text: Column) -> Column:
        custom_role = unescape(
            delimiter.substr(
                lit(len(_ROLE) + 1), length(delimiter) - len(_ROLE) - len(_TURN)
            )
        )
        role = coalesce(
            _map_value(delimiter, _OPENERS, list(_ROLE_DELIMITERS)), custom_role
        )
        return struct(role.alias("role"), unescape(text).alias("text"))

    return zip_with(
        regexp_extract_all(formatted, pattern, 1),
        regexp_extract_all(formatted, pattern, 2),
        parse_turn,
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss mask spans."""
    parts = transform(
        spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
    return array_join(parts, "")


def _control_start_pattern() -> str:
    """Build a regex matching the first character of a control string at any level of escaping."""
    suffixes_by_char: dict[str, list[str]] = {}
    for control in CONTROL_STRINGS:
        suffixes_by_char.setdefault(re.escape(control[0]), []).append(
            re.escape(control[1:])
        )
    return "|".join(
        rf"{first}(?=\\*(?:{'|'.join(suffixes)}))"
        for first, suffixes in suffixes_by_char.items()
    )


def _map_value(key: Column, keys: list[str], values: list[str]) -> Column:
    return try_element_at(map_from_arrays(lit(keys), lit(values)), key)

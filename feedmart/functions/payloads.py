"""Strict JSON object parsing that runs entirely in the JVM.

``from_json`` alone is too permissive for validation: it coerces ``12`` to ``"12"`` and ignores
trailing content. To distinguish strings from other types, each string literal is prefixed with a
marker before parsing. To detect trailing content, the payload is wrapped in an array ending in an
unmarked sentinel object, which the parser reaches only if nothing else follows the payload.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
UNESCAPED_STRING_PATTERN = r'"([^"\\\x00-\x1f]*+)"'
STRING_MARKER = "s"
SENTINEL_KEY = "end"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser limits numbers to 1,000 digits and nesting to 1,000 levels. A payload shorter than
# this cannot hit either limit.
PARSER_LIMIT = 1000
WHITESPACE_PATTERN = r"[ \t\n\r]*+"
VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
SCALAR_PATTERN = f"{WHITESPACE_PATTERN}(?:{VALID_STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null){WHITESPACE_PATTERN}"
MEMBER_PATTERN = (
    f"{WHITESPACE_PATTERN}{VALID_STRING_PATTERN}{WHITESPACE_PATTERN}:{SCALAR_PATTERN}"
)
FLAT_CONTAINER_PATTERN = rf"\[(?:{SCALAR_PATTERN}(?:,{SCALAR_PATTERN})*+|{WHITESPACE_PATTERN})\]|\{{(?:{MEMBER_PATTERN}(?:,{MEMBER_PATTERN})*+|{WHITESPACE_PATTERN})\}}"


def build_simple_object_pattern(names: Iterable[str]) -> str:
    """Build a fast-path regex for a typical valid object, with one capture group per value.

    Keys must be in the given order, with escape-free string values. Matches can skip the parser.
    """
    members = ", ?".join(
        f"{re.escape(json.dumps(name))}: ?{UNESCAPED_STRING_PATTERN}" for name in names
    )
    return rf"\A\{{{members}\}}\z"


def parse_marked(payload: Column) -> Column:
    """Parse a payload for :class:`JsonObject`. Select the result first to avoid reparsing."""
    marked = F.regexp_replace(payload, STRING_LITERAL_PATTERN, f'"{STRING_MARKER}$1"')
    marked = F.when(F.octet_length(payload) < PARSER_LIMIT, marked).otherwise(
        _shrink_to_parser_limits(marked)
    )
    wrapped = F.concat(F.lit("["), marked, F.lit(f',{{"{SENTINEL_KEY}":0}}]'))
    return F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)


class JsonObject:
    """Checks and accessors for :func:`parse_marked` output. Duplicate keys use the last value."""

    def __init__(self, parsed: Column):
        members = F.get(parsed, 0)
        sentinel = F.get(parsed, 1)
        self.is_malformed = (
            members.isNull()
            | sentinel.isNull()
            | ~F.map_contains_key(sentinel, SENTINEL_KEY)
        )
        self._names = F.reverse(F.map_keys(members))
        self._values = F.reverse(F.map_values(members))

    def has_other_than(self, names: Iterable[str]) -> Column:
        """Check whether the object has any key not in ``names``."""
        return F.size(F.array_except(self._names, _prefix_with_marker(names))) > 0

    def lacks_any_of(self, names: Iterable[str]) -> Column:
        """Check whether any key in ``names`` is missing. A null-valued key counts as present."""
        return F.size(F.array_except(_prefix_with_marker(names), self._names)) > 0

    def holds_non_text(self, name: str) -> Column:
        """Check whether a value is a number, boolean, array or object. Null values return null."""
        return ~self._value(name).startswith(STRING_MARKER)

    def text(self, name: str) -> Column:
        """Return the decoded value for ``name``, which must be a string or null."""
        return F.substr(self._value(name), F.lit(len(STRING_MARKER) + 1))

    def _value(self, name: str) -> Column:
        return F.get(
            self._values,
            (F.array_position(self._names, STRING_MARKER + name) - 1).cast("int"),
        )


def _prefix_with_marker(names: Iterable[str]) -> Column:
    return F.lit([STRING_MARKER + name for name in names])


def _shrink_to_parser_limits(payload: Column) -> Column:
    """Shrink a payload to fit the parser's limits without changing its validation result.

    Digit runs are truncated to two digits. Valid nested arrays and objects are replaced with 0,
    innermost first. Each pattern matches whole string literals first to preserve their contents.
    """
    truncated = F.regexp_replace(
        payload, f"({STRING_LITERAL_PATTERN})|([0-9]{{2}})[0-9]++", "$1$3"
    )
    nested_pattern = rf"({STRING_LITERAL_PATTERN})|([\[:,]){WHITESPACE_PATTERN}(?:{FLAT_CONTAINER_PATTERN})"

    def flatten_once(text: Column, _: Column) -> Column:
        # String literals also get the placeholder appended; strip it after their closing quote.
        return F.replace(
            F.regexp_replace(text, nested_pattern, "$1$3\r0\r"),
            F.lit('"\r0\r'),
            F.lit('"'),
        )

    num_passes = F.regexp_count(payload, F.lit(r"[\[{]")) - PARSER_LIMIT // 2
    return F.aggregate(F.array_repeat(F.lit(0), num_passes), truncated, flatten_once)

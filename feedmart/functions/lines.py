"""Parse feed lines in hosts or adblock format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The syntax of the two feed formats.
ADBLOCK_SUFFIX = ".txt"
ADBLOCK_RULE_PATTERN = r"\|\|([^|^]+)\^"
ALLOW_PREFIX = "@@"
ADBLOCK_COMMENT = "!"
HOSTS_COMMENT = "#"
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A token is a run of non-whitespace characters. Printable ASCII is tried first as a fast path.
TOKEN_PATTERN = rf"(?:[!-~]++|[^{WHITESPACE_CHARS}])++"
INDENT_PATTERN = rf"^[{WHITESPACE_CHARS}]*+"
HOSTS_ENTRY_PATTERN = rf"{INDENT_PATTERN}(?!{HOSTS_COMMENT})"


def is_adblock(source: Column) -> Column:
    """Detect adblock feeds by their case-sensitive URL suffix, regardless of content."""
    return source.endswith(ADBLOCK_SUFFIX)


def feed_format(source: Column) -> Column:
    """Return the feed format: ``adblock`` or ``hosts``."""
    return F.when(is_adblock(source), "adblock").otherwise("hosts")


def split_tokens(text: Column) -> Column:
    """Split text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def extract_host(source: Column, line: Column) -> Column:
    """Extract the host from a line, or return ``''`` if there is none.

    Hosts format uses the second or only token: aliases are dropped, and inline comments are
    treated as tokens. Adblock format uses the first text between ``||`` and ``^`` anywhere in the
    line, so allow rules and commented-out rules also yield a host.
    """
    host_pattern = rf"{HOSTS_ENTRY_PATTERN}(?:{TOKEN_PATTERN}[{WHITESPACE_CHARS}]++)?({TOKEN_PATTERN})"
    return F.when(
        is_adblock(source), F.regexp_extract(line, ADBLOCK_RULE_PATTERN, 1)
    ).otherwise(F.regexp_extract(line, host_pattern, 1))


def extract_address(source: Column, line: Column) -> Column:
    """Extract the token before the host in a hosts line, or ``''``. It is not validated."""
    address_pattern = rf"{HOSTS_ENTRY_PATTERN}({TOKEN_PATTERN})[{WHITESPACE_CHARS}]++[^{WHITESPACE_CHARS}]"
    return F.when(is_adblock(source), "").otherwise(
        F.regexp_extract(line, address_pattern, 1)
    )


def inline_comment(source: Column, line: Column) -> Column:
    """Extract the trimmed comment after a hosts line's address and host, or null if absent."""
    two_tokens = rf"{HOSTS_ENTRY_PATTERN}(?:{TOKEN_PATTERN}[{WHITESPACE_CHARS}]++){{2}}"
    pattern = rf"(?s){two_tokens}{HOSTS_COMMENT}[{WHITESPACE_CHARS}]*+(.*[^{WHITESPACE_CHARS}])"
    has_comment = ~is_adblock(source) & line.contains(HOSTS_COMMENT)
    return F.when(has_comment, F.nullif(F.regexp_extract(line, pattern, 1), F.lit("")))


def bind_fields(address: Column, host: Column, field_count: int) -> list[Column]:
    """Map a line's one or two tokens to record fields by position.

    If the token and field counts differ, a single ``''`` is prepended. A host-only line therefore
    gets an empty address, and a two-token line yields ``''`` for a single-field record.
    """

    def pad_tokens(*tokens: Column) -> list[Column | str | None]:
        prefix = [] if len(tokens) == field_count else [""]
        return [*prefix, *tokens, *[None] * field_count][:field_count]

    is_host_only = address == ""
    cases = zip(pad_tokens(host), pad_tokens(address, host), strict=True)
    return [
        F.when(is_host_only, host_only).otherwise(with_address).cast("string")
        for host_only, with_address in cases
    ]


def classify_line(line: Column) -> Column:
    """Classify a line as ``blank``, ``comment``, ``rule`` or ``plain``, regardless of format."""
    return (
        F.when(line.isNull() | line.rlike(rf"{INDENT_PATTERN}\z"), "blank")
        .when(
            line.rlike(f"{INDENT_PATTERN}[{HOSTS_COMMENT}{ADBLOCK_COMMENT}]"), "comment"
        )
        .when(line.contains("||") & line.rlike(ADBLOCK_RULE_PATTERN), "rule")
        .otherwise("plain")
    )


def classify_listing_action(source: Column, line: Column) -> Column:
    """Classify a listing's intended action as ``allow``, ``disabled`` or ``block``."""
    trimmed = F.ltrim(line, F.lit(" \t"))
    return (
        F.when(is_adblock(source) & trimmed.startswith(ALLOW_PREFIX), "allow")
        .when(is_adblock(source) & trimmed.startswith(ADBLOCK_COMMENT), "disabled")
        .otherwise("block")
    )

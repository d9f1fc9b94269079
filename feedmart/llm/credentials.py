"""Detect secrets in text: three fixed patterns, plus hard-to-guess values in credential contexts.

Loose context matching finds many placeholders, such as "changeme" or "xxxxxxxx". Real credentials
are distinguished from them by estimated password strength (see ``guessing``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.guessing import PasswordStrengthEstimator
from feedmart.llm.rows import make_text_udf

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
HEX_SECRET_PATTERN = re.compile("[0-9a-f]{32,}")

# Common suffixes of credential names.
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "apikey",
    "_key",
    "-key",
)
NAME = "(?:" + "|".join(SECRET_KEYWORDS) + ")"
VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`,;]*[^\s"'`,;.]))"""
CONTEXT_PATTERNS = tuple(
    re.compile(pattern, re.IGNORECASE | re.ASCII)
    for pattern in (
        rf"""{NAME}["']?[ \t]*(?::=|=>|[:=])[ \t]*{VALUE_PATTERN}""",
        rf"(?:--{NAME}|\bbearer|\bauthorization: *basic) +(?=\S*[^\sa-z.,;]){VALUE_PATTERN}",
        rf"{NAME} (?:is|was):? +(?=\S*[^\sa-z.,;!?-]){VALUE_PATTERN}",
        r"://[^\s:/@]+:([^\s/@]+)@",
    )
)
# Values that only reference a secret: variables, templates, calls and lookups.
PLACEHOLDER_PATTERN = re.compile(
    r"\$\{?[A-Za-z_]+\}?$|\$[{(]|\{\{|%\(|[<{%].*[>}%]$|[A-Za-z_.]+[(\[]"
)

# Most texts contain none of these, and substring searches are far cheaper than the regexes.
PREFILTER_KEYWORDS = tuple(
    keyword.encode()
    for keyword in (*SECRET_KEYWORDS, "akia", "bearer", "authorization", "://")
)
HEX_AS_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)

MIN_BITS = 20.0
FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, bits: double, pattern: string,"
    " match_start: long>>"
)


class Finding(NamedTuple):
    """A secret's offsets, strength in bits, and segment kinds in its lowest-cost segmentation."""

    kind: str
    start: int
    end: int
    bits: float
    pattern: str
    match_start: int


def find_secrets(
    docs: DataFrame, words: Iterable[str] = (), min_bits: float = MIN_BITS
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end``, ``bits`` and ``pattern`` of each finding.

    The kinds ``assign``, ``access`` and ``hex`` are reported regardless of strength. Any other value
    in a credential context is a ``credential`` if it scores at least ``min_bits``, with ``words``
    (most frequent first) as the attacker's dictionary. Offsets locate the value in code points, with
    exclusive ends. An ``assign`` match also includes the key name, from ``match_start``, which for
    other kinds equals ``start``. Findings are sorted by ``match_start``, then by kind as listed here.

    Each text is scanned independently and in full, without a shuffle, so duplicate rows get
    identical results. Null and empty texts have no findings. Empty input gives empty output.
    """
    guesser = PasswordStrengthEstimator(words)
    scan_udf = make_text_udf(
        lambda texts: (findings(text, guesser, min_bits) for text in texts),
        FINDINGS_SCHEMA,
    )
    return docs.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    docs: DataFrame,
    words: Iterable[str] = (),
    min_bits: float = MIN_BITS,
    mask: str = "<secret>",
) -> DataFrame:
    """Replace :func:`find_secrets` matches in ``text`` with ``mask``, preserving nulls."""
    guesser = PasswordStrengthEstimator(words)

    def redact(texts: list[str]) -> Iterator[str]:
        for text in texts:
            pieces, position = [], 0
            for finding in sorted(
                findings(text, guesser, min_bits), key=lambda f: f.start
            ):
                if finding.start >= position:
                    pieces += [text[position : finding.start], mask]
                position = max(position, finding.end)
            yield "".join(pieces) + text[position:]

    redacted = make_text_udf(redact, "string")("text")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def findings(
    text: str, guesser: PasswordStrengthEstimator, min_bits: float = MIN_BITS
) -> list[Finding]:
    """Return the secrets found in one text, sorted by match position."""
    encoded = text.encode()
    has_keyword = any(map(encoded.lower().__contains__, PREFILTER_KEYWORDS))
    if not has_keyword and b"0" * 32 not in encoded.translate(HEX_AS_ZERO):
        return []

    def score_match(kind: str, match_start: int, start: int, end: int) -> Finding:
        segments = guesser.cheapest(text[start:end])
        pattern = "+".join(dict.fromkeys(segment.kind for segment in segments))
        return Finding(
            kind,
            start,
            end,
            sum(segment.bits for segment in segments),
            pattern,
            match_start,
        )

    results = [score_match(*match) for match in _find_base_matches(text)]
    for span in set(_find_context_spans(text)) - {(f.start, f.end) for f in results}:
        finding = score_match("credential", span[0], *span)
        if finding.bits >= min_bits:
            results.append(finding)
    return sorted(results, key=lambda f: (f.match_start, KINDS.index(f.kind), f.end))


def _find_base_matches(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield the kind, match start, value start and value end of each fixed-pattern match."""
    for match in ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH:
            yield "assign", match.start(), *match.span(2)
    for kind, pattern in (("access", ACCESS_KEY_PATTERN), ("hex", HEX_SECRET_PATTERN)):
        yield from (
            (kind, match.start(), *match.span()) for match in pattern.finditer(text)
        )


def _find_context_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in CONTEXT_PATTERNS:
        for match in pattern.finditer(text):
            if not PLACEHOLDER_PATTERN.match(match[match.lastindex]):
                yield match.span(match.lastindex)

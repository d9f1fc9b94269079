"""Password strength estimation, in bits, against an attacker who tries likely patterns first.

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans.
Dynamic programming finds the minimum-cost segmentation, following Wheeler, "zxcvbn: Low-Budget
Password Strength Estimation" (2016).
"""

from __future__ import annotations

import base64
import re
import string
from collections.abc import Iterable, Iterator
from math import log2
from pathlib import Path
from typing import NamedTuple

# Very common passwords and placeholders, most likely first.
COMMON_WORDS = (
    """password admin secret test changeme example your token key here none null true
    false default welcome letmein login root user pass guest master dummy sample placeholder
    redacted insert replace api access love iloveyou monkey dragon football baseball sunshine
    princess shadow superman hello summer winter spring autumn""".split()
)

# US keyboard rows, unshifted and shifted. Each row is offset half a key further to the right.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
KEYBOARD_POSITIONS = {
    key: (row, column)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = ((0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1))

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LEET_SUBSTITUTIONS = str.maketrans("@4310$57", "aaeiosst")

YEAR = "(?:19|20)[0-9]{2}"
MONTH = "(?:0[1-9]|1[0-2])"
DAY = "(?:0[1-9]|[12][0-9]|3[01])"
# The regex for each date format and the size of its search space.
DATE_PATTERNS = (
    (YEAR, 200),
    (rf"{YEAR}(?P<mark>[-./_]?){MONTH}(?P=mark){DAY}", 200 * 366),
    (rf"{DAY}(?P<mark>[-./_]?){MONTH}(?P=mark){YEAR}", 200 * 366),
    (rf"{MONTH}(?P<mark>[-./_]?){DAY}(?P=mark){YEAR}", 200 * 366),
    (rf"(?:{DAY}{MONTH}|{MONTH}{DAY})[0-9]{{2}}", 100 * 366),
)

MIN_LENGTH = 3
# Longer walks and repeated units are covered by multiple segments.
MAX_WALK_LENGTH = 24
MAX_PERIOD = 32
# Penalty per pattern match: the attacker must also guess which pattern type comes next.
SEGMENT_BITS = 2.0


class Segment(NamedTuple):
    """A span of a value and its guessing cost in bits."""

    kind: str
    start: int
    end: int
    bits: float


def load_vocabulary_words(path: str) -> list[str]:
    """Load the English words from a tokenizer rank file, which lists frequent words first."""
    tokens = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    )
    return [
        token.decode().strip()
        for token in tokens
        if re.fullmatch(rb" [A-Za-z]{3,}", token)
    ]


def brute_force_bits(character: str) -> float:
    """Return the brute-force cost of a character in bits, based on its character class size."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


class PasswordStrengthEstimator:
    """Estimates strength using a ranked dictionary of common passwords followed by ``words``."""

    def __init__(self, words: Iterable[str] = ()):
        vocabulary = dict.fromkeys(
            word.translate(LOWER_CASE) for word in (*COMMON_WORDS, *words)
        )
        self._ranks = {word: rank for rank, word in enumerate(vocabulary, start=1)}
        # Maps each prefix to the length of the longest word that starts with it.
        self._reach = {
            word[:MIN_LENGTH]: len(word) for word in sorted(vocabulary, key=len)
        }

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses needed to find ``value``."""
        return sum(segment.bits for segment in self.cheapest(value))

    def cheapest(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, ordered by position."""
        costs = [0.0] + [float("inf")] * len(value)
        backpointers: list[Segment | None] = [None] * len(costs)
        for segment in self.candidates(value):
            if costs[segment.start] + segment.bits < costs[segment.end]:
                costs[segment.end] = costs[segment.start] + segment.bits
                backpointers[segment.end] = segment
        reversed_path, segment = [], backpointers[-1]
        while segment:
            if (
                reversed_path
                and reversed_path[-1].kind == segment.kind == "brute_force"
            ):
                successor = reversed_path.pop()
                segment = segment._replace(
                    end=successor.end, bits=segment.bits + successor.bits
                )
            reversed_path.append(segment)
            segment = backpointers[segment.start]
        return reversed_path[::-1]

    def candidates(self, value: str) -> Iterator[Segment]:
        """Yield all candidate segments in ascending order of start position."""
        matches_by_start: dict[int, list[Segment]] = {}
        for segment in (*_match_dates(value), *self._repeats(value)):
            matches_by_start.setdefault(segment.start, []).append(segment)
        lowered = value.translate(LOWER_CASE)
        unleeted = lowered.translate(LEET_SUBSTITUTIONS)
        for start, character in enumerate(value):
            yield Segment("brute_force", start, start + 1, brute_force_bits(character))
            yield from matches_by_start.get(start, ())
            yield from self._words(value, lowered, unleeted, start)
            yield from _match_walks(value, start)

    def _words(
        self, value: str, lowered: str, unleeted: str, start: int
    ) -> Iterator[Segment]:
        prefixes = (
            variant[start : start + MIN_LENGTH] for variant in (lowered, unleeted)
        )
        max_length = max(self._reach.get(prefix, 0) for prefix in prefixes)
        for end in range(start + MIN_LENGTH, min(start + max_length, len(value)) + 1):
            word = (
                lowered[start:end]
                if lowered[start:end] in self._ranks
                else unleeted[start:end]
            )
            if word in self._ranks:
                token = value[start:end]
                case_bits = 1 if token.isupper() else sum(map(str.isupper, token))
                leet_bits = sum(
                    a != b for a, b in zip(lowered[start:end], word, strict=True)
                )
                bits = SEGMENT_BITS + log2(self._ranks[word]) + case_bits + leet_bits
                yield Segment("word", start, end, bits)

    def _repeats(self, value: str) -> Iterator[Segment]:
        for period in range(1, min(MAX_PERIOD, len(value) // 2) + 1):
            for match in re.finditer(rf"(.{{{period}}})\1++", value):
                unit = match[1]
                # Skip units that are themselves repeats; a shorter period already matched them.
                if unit not in (unit + unit)[1:-1]:
                    bits = SEGMENT_BITS + self.bits(unit) + log2(len(match[0]) / period)
                    yield Segment("repeat", *match.span(), bits)


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, cardinality in DATE_PATTERNS:
        for match in re.finditer(f"(?=({pattern}))", value):
            yield Segment("date", *match.span(1), SEGMENT_BITS + log2(cardinality))


def _match_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield keyboard walks and alphanumeric sequences. Each direction change adds to the cost."""
    for get_step in (_keyboard_step, _alphabet_step):
        bits = SEGMENT_BITS + log2(len(KEYBOARD_POSITIONS))
        direction = None
        for end in range(start + 2, min(start + MAX_WALK_LENGTH, len(value)) + 1):
            step = get_step(value[end - 2], value[end - 1])
            if step is None:
                break
            if step != direction:
                bits = bits + 1 + log2(len(ADJACENT_KEY_OFFSETS))
                direction = step
            if end - start >= MIN_LENGTH:
                yield Segment("walk", start, end, bits + log2(end - start))


def _keyboard_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in KEYBOARD_POSITIONS or second not in KEYBOARD_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        KEYBOARD_POSITIONS[first],
        KEYBOARD_POSITIONS[second],
    )
    step = (next_row - row, next_column - column)
    return step if step in ADJACENT_KEY_OFFSETS else None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 and (first + second).isalnum() else None

"""Format-preserving keyed permutations, implemented as column expressions.

A value is a list of mixed-radix digits. An alternating Feistel network adds a keyed hash of the odd
positions to the even ones and vice versa, so every round is invertible and no two values ever
share a pseudonym (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.llm.rows import let

ROUNDS = 10

# Inclusive code point ranges, as first and last character. Characters map within their own range.
ALPHABETS = ("09", "az", "AZ", "àö", "øÿ", "ÀÖ", "αω", "ая", "АЯ", "一龥")
PERMUTED_CHAR_PATTERN = (
    "[" + "".join(f"{first}-{last}" for first, last in ALPHABETS) + "]"
)


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher for one key. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def digits(self, tweak: str, digits: Column, radices: Column) -> Column:
        """Permute an array of digits. Each ``tweak`` gives an independent permutation."""
        subkey = hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest()
        rounds = sorted(range(ROUNDS), reverse=self.inverse)
        sign = -1 if self.inverse else 1

        def apply_network(radix: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 1)
                hash_inputs = (
                    F.lit(subkey),
                    round_idx,
                    F.size(state),
                    fixed_half.cast("array<string>"),
                )

                def shift_digit(round_hash: Column, digit: Column, i: Column) -> Column:
                    shift = sign * F.pmod(F.xxhash64(round_hash, i), radix[i])
                    is_active = (i + round_idx) % 2 == 0
                    return F.when(is_active, F.pmod(digit + shift, radix[i])).otherwise(
                        digit
                    )

                return let(
                    F.sha2(F.concat_ws(":", *hash_inputs), 256),
                    lambda round_hash: F.transform(
                        state, lambda digit, i: shift_digit(round_hash, digit, i)
                    ),
                )

            return F.aggregate(F.lit(rounds), digits.cast("array<long>"), apply_round)

        return let(radices, apply_network)

    def numbers(
        self, tweak: str, numbers: Column, ranges: list[tuple[int, int]]
    ) -> Column:
        """Permute an array of numbers, keeping each within its inclusive range."""
        bounds = F.lit([list(pair) for pair in ranges])

        def encode_number(number: Column) -> Column:
            matched_range = F.filter(
                bounds, lambda pair: number.between(pair[0], pair[1])
            )[0]
            return F.struct(
                matched_range[0].alias("first"),
                (number - matched_range[0]).alias("digit"),
                (matched_range[1] - matched_range[0] + 1).alias("radix"),
            )

        def permute_and_decode(encoded: Column) -> Column:
            digits = self.digits(tweak, encoded["digit"], encoded["radix"])
            return F.zip_with(
                encoded["first"], digits, lambda first, digit: first + digit
            )

        return let(F.transform(numbers, encode_number), permute_and_decode)

    def characters(self, tweak: str, value: Column) -> Column:
        """Permute a string's letters and digits. Other characters are ignored and preserved."""
        matched_chars = F.regexp_extract_all(value, F.lit(PERMUTED_CHAR_PATTERN), 0)
        ranges = [(ord(first), ord(last)) for first, last in ALPHABETS]
        code_points = self.numbers(
            tweak, F.transform(matched_chars, lambda char: F.ascii(char)), ranges
        )
        permuted_chars = F.transform(
            code_points,
            lambda code_point: F.printf(F.lit("%c"), code_point.cast("int")),
        )
        return interleave(F.split(value, PERMUTED_CHAR_PATTERN), permuted_chars)


def interleave(parts: Column, replacements: Column) -> Column:
    """Rejoin the ``parts`` of a split string, inserting ``replacements`` where the matches were."""
    pairs = F.zip_with(
        parts,
        replacements,
        lambda part, replacement: F.concat_ws("", part, replacement),
    )
    return F.array_join(pairs, "")

"""Normalization and validation of hostnames and IP addresses."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# IP address and hostname syntax.
IP_ADDRESS_PATTERN = r"[0-9a-fA-F:.]{2,39}"
SINKHOLE_ADDRESSES = ("0.0.0.0", "127.0.0.1", "::", "::1")
DOTTED_QUAD_PATTERN = r"[0-9]+(\.[0-9]+){3}"
OCTET_PATTERN = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
NAME = r"(?:[a-z0-9_-]++\.)++[a-z][a-z0-9-]*+"
MAX_NAME_LENGTH = 253
MAX_LABEL_LENGTH = 63


def matches(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def drop_trailing_dot(url: Column) -> Column:
    """Remove a single trailing dot."""
    return F.when(url.endswith("."), F.left(url, F.length(url) - 1)).otherwise(url)


def is_ascii(text: Column) -> Column:
    """Check whether the string contains only ASCII (single-byte) characters."""
    return F.length(text) == F.octet_length(text)


def normal_form(url: Column) -> Column:
    """Normalize a name for DNS comparison: strip the trailing dot and lowercase ASCII letters."""
    name = drop_trailing_dot(url)
    # F.lower is much faster than F.translate, but would also lowercase non-ASCII letters.
    return F.when(is_ascii(url), F.lower(name)).otherwise(
        F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    )


def is_resolvable(name: Column) -> Column:
    """Check whether a resolver can block a normalized name. False for IPs, paths and wildcards."""
    return (F.length(name) <= MAX_NAME_LENGTH) & matches(name, NAME)


def last_labels(name: Column, count: int) -> Column:
    """Return the last ``count`` dot-separated labels, or the whole name if it has fewer."""
    return F.substring_index(name, ".", -count)


def parent_domains(name: Column) -> Column:
    """Return parent domains with at least two labels: ``a.b.c.d`` gives ``b.c.d`` and ``c.d``."""
    return F.regexp_extract_all(name, F.lit(r"\.(?=([^.]+\..+))"), 1)


def address_shape(ip: Column) -> Column:
    """Classify an address as ``missing``, ``ipv4``, ``ipv6`` or ``other``."""
    return (
        F.when(ip == "", "missing")
        .when(matches(ip, rf"{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}"), "ipv4")
        .when(ip.contains(":") & matches(ip, IP_ADDRESS_PATTERN), "ipv6")
        .otherwise("other")
    )


def host_fault(name: Column) -> Column:
    """Return a hostname's first validation error, or null if valid. Expects no trailing dot."""
    bad_label_pattern = rf"\A[.-]|[.-]\z|\.[.-]|-\.|[^.]{{{MAX_LABEL_LENGTH + 1}}}"
    return (
        F.when(name == "", "empty")
        .when(matches(name, DOTTED_QUAD_PATTERN), "address")
        .when(name.contains("*"), "wildcard")
        .when(name.contains("/"), "path")
        .when(~is_ascii(name), "non_ascii")
        .when(~matches(name, r"[\w.-]*+"), "bad_character")
        .when(F.length(name) > MAX_NAME_LENGTH, "too_long")
        .when(~name.contains("."), "single_label")
        .when(name.rlike(bad_label_pattern), "bad_label")
    )

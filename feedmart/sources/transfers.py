"""Decompress and decode raw response bytes into feed text."""

from __future__ import annotations

import gzip
import sys
import zlib
from email.message import Message

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedmart.functions.columns import evaluate_once
from feedmart.model import BIGINT, LANDING, QUALITY, Field, Table
from feedmart.operators.frames import union_with_label
from feedmart.scratch import materialize
from feedmart.sources.store import Store

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_FIELDS = (Field("response_id", BIGINT), Field("source"))
_TRANSFER_FIELDS = (
    Field("content", BinaryType()),
    Field("content_type"),
    Field("content_encoding"),
)
TRANSFERS = Table(
    LANDING, "feed_transfers", (*_RESPONSE_FIELDS, *_TRANSFER_FIELDS), ("response_id",)
)
BODIES = Table(
    LANDING, "feed_bodies", (*_RESPONSE_FIELDS, Field("body")), TRANSFERS.key
)
BROKEN_TRANSFERS = Table(QUALITY, "broken_transfers", TRANSFERS.fields, TRANSFERS.key)


def decode(content: bytes, charset: str | None, fallback_charset: str = "utf-8") -> str:
    """Decode with ``charset``, or the fallback if it is unknown. A byte-order mark is preserved."""
    try:
        return content.decode(charset or fallback_charset, errors="replace")
    except (LookupError, UnicodeError):
        return content.decode(fallback_charset, errors="replace")


def decode_transfer(
    content: bytes | None,
    content_type: str | None,
    content_encoding: str | None,
    fallback_charset: str = "utf-8",
) -> str | None:
    """Decode content using its HTTP headers. Return None if it is missing or decompression fails."""
    if content is None:
        return None
    try:
        for encoding in reversed(
            (content_encoding or "").lower().replace(",", " ").split()
        ):
            content = _decompress(content, encoding)
    except (EOFError, OSError, zlib.error):
        return None
    headers = Message()
    headers["Content-Type"] = content_type or ""
    return decode(content, headers.get_content_charset(), fallback_charset)


def land_bodies(store: Store, fallback_charset: str = "utf-8") -> None:
    """Decode the store's transfers into UTF-8 bodies and quarantine corrupt ones unchanged."""

    def decode_batch(*columns: pa.Array) -> pa.Array:
        transfers = (
            [value.as_py() for value in row] for row in zip(*columns, strict=True)
        )
        return pa.array(
            (decode_transfer(*transfer, fallback_charset) for transfer in transfers),
            pa.string(),
        )

    transfers_df = store.read(TRANSFERS)
    body = F.arrow_udf(decode_batch, "string")(
        *(field.name for field in _TRANSFER_FIELDS)
    )
    decoded_df = transfers_df.select(
        "response_id", "source", evaluate_once(body).alias("body")
    )
    staged_bodies = store.stage(BODIES, decoded_df.dropna(subset="body"))
    store.replace(
        {BROKEN_TRANSFERS: _find_undecoded_transfers(transfers_df, staged_bodies.rows)}
    )
    store.publish(staged_bodies)


def get_transfer_outcomes(store: Store) -> DataFrame:
    """Return each landed transfer's outcome: ``ok`` with its body length and MD5, or ``broken``."""
    dfs_by_outcome = {"ok": store.read(BODIES), "broken": store.read(BROKEN_TRANSFERS)}
    return union_with_label(dfs_by_outcome, "outcome").select(
        "response_id",
        "source",
        "outcome",
        F.length("body").cast("long").alias("characters"),
        F.md5("body").alias("text_md5"),
    )


def _find_undecoded_transfers(
    transfers_df: DataFrame, bodies_df: DataFrame
) -> DataFrame:
    """Anti-join on IDs first, so payloads are shuffled only if very many transfers are corrupt."""
    missing_ids_df = transfers_df.select("response_id").join(
        bodies_df, "response_id", "left_anti"
    )
    return transfers_df.join(materialize(missing_ids_df), "response_id", "left_semi")


def _decompress(content: bytes, encoding: str) -> bytes:
    if encoding == "identity":
        return content
    if encoding in ("gzip", "x-gzip") and content:
        return gzip.decompress(content)
    if encoding != "deflate":
        raise OSError(f"cannot undo the content coding {encoding}")
    try:
        return zlib.decompress(content)
    except zlib.error:
        # Some servers send raw deflate, without the zlib wrapper that the standard requires.
        return zlib.decompress(content, -zlib.MAX_WBITS)

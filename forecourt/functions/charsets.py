"""Decode HTTP response bodies with Python codecs, since Spark's `decode` supports only a few charsets."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_extract, upper

from forecourt.schemas import STRING, struct_of

DEFAULT_CHARSET = "ISO-8859-1"

_CHARSET_PATTERN = r"""(?i);\s*charset\s*=\s*["']?([\w.:-]+)"""


def decode_body(body: Column, content_type: Column) -> Column:
    """Decode a response body into a struct of its `text` and the `charset` used.

    Uses the Content-Type charset, falling back to the default if it is missing or unknown. Undecodable bytes are
    replaced with U+FFFD, and encoding declarations inside the body are ignored.
    """
    header_charset = upper(regexp_extract(content_type, _CHARSET_PATTERN, 1))
    return arrow_udf(_decode_batch, struct_of(text=STRING, charset=STRING))(
        body, header_charset
    )


def _decode_batch(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
    decoded = map(_decode, bodies.to_pylist(), charsets.to_pylist())
    return pa.array(
        list(decoded), pa.struct({"text": pa.string(), "charset": pa.string()})
    )


def _decode(body: bytes | None, charset: str | None) -> tuple[str | None, str | None]:
    if body is None:
        return None, None
    try:
        return (
            body.decode(charset or DEFAULT_CHARSET, "replace"),
            charset or DEFAULT_CHARSET,
        )
    except (LookupError, UnicodeError):
        return body.decode(DEFAULT_CHARSET), DEFAULT_CHARSET

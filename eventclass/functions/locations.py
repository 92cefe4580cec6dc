"""Column expressions for object store URIs and keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substr,
    try_url_decode,
    when,
)

from eventclass.functions.numbers import is_full_match

_S3_URI_PATTERN = r"(?s)\A[sS]3://([^/]++)(.*)"

# Well-formed UTF-8 byte sequences (RFC 3629), with each byte percent-encoded as %XX.
_HEX = "[0-9A-F]"
_CONTINUATION_BYTE = f"%[89AB]{_HEX}"
_ESCAPED_CHARACTERS = (
    f"%[0-7]{_HEX}",
    f"%(?:C[2-9A-F]|D{_HEX}){_CONTINUATION_BYTE}",
    f"(?:%E0%[AB]{_HEX}|%E[1-9ABCEF]{_CONTINUATION_BYTE}|%ED%[89]{_HEX}){_CONTINUATION_BYTE}",
    f"(?:%F0%[9AB]{_HEX}|%F[1-3]{_CONTINUATION_BYTE}|%F4%8{_HEX}){_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
)
_DECODABLE_KEY = f"(?i:[^%]++|{'|'.join(_ESCAPED_CHARACTERS)})*+"


def uri_bucket(uri: Column) -> Column:
    """Extract the bucket from ``s3://BUCKET/PREFIX``. Returns null for other schemes or an empty bucket name."""
    return when(uri.rlike(_S3_URI_PATTERN), regexp_extract(uri, _S3_URI_PATTERN, 1))


def uri_prefix(uri: Column) -> Column:
    """Extract the possibly empty prefix of ``s3://BUCKET/PREFIX``, trimming outer slashes. Null without a bucket."""
    return when(
        uri.rlike(_S3_URI_PATTERN),
        btrim(regexp_extract(uri, _S3_URI_PATTERN, 2), lit("/")),
    )


def build_s3_uri(bucket: Column, key: Column) -> Column:
    """Build an ``s3://BUCKET/KEY`` URI."""
    return concat(lit("s3://"), bucket, lit("/"), key)


def to_folder_prefix(prefix: Column) -> Column:
    """Append a trailing slash to a prefix, so that ``latest`` does not match ``latest_old``."""
    return concat(prefix, lit("/"))


def build_object_key(prefix: Column, rel_path: Column) -> Column:
    """Build the object key for a local file uploaded under a prefix, converting backslashes to slashes."""
    return replace(concat(to_folder_prefix(prefix), rel_path), lit("\\"), lit("/"))


def strip_key_prefix(key: Column, prefix: Column) -> Column:
    """Remove ``prefix`` from a key. Assumes the key starts with it."""
    return substr(key, length(prefix) + 1)


def folder_depth(key: Column) -> Column:
    """Return the folder depth of a key by counting its slashes."""
    return octet_length(key) - octet_length(replace(key, lit("/")))


def folder_at_depth(key: Column, depth: Column) -> Column:
    """Return the key up to and including its ``depth``-th slash. Depth 0 gives an empty string (the bucket root)."""
    return when(depth == 0, "").otherwise(
        to_folder_prefix(call_function("substring_index", key, lit("/"), depth))
    )


def decode_key(key: Column) -> Column:
    """URL-decode a key once. Keys with a malformed escape or invalid UTF-8 are returned unchanged."""
    return when(is_full_match(key, _DECODABLE_KEY), try_url_decode(key)).otherwise(key)

"""The byte hash that places a text key in one of n output files.

A key's hash starts at 1 and becomes ``31 * h + b`` for each UTF-8 byte ``b`` of
the key read as a signed byte, wrapped to 32 bits; the file is
``(h & 0x7FFFFFFF) mod n``. This is how a Hadoop ``Text`` key is placed by the
default hash partitioner, so files written here line up with such jobs.

Working modulo 2^31 at every step gives the masked value directly and never
overflows a bigint. The fold is a higher-order function and is interpreted, so
apply it after aggregation, once per distinct key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_MODULUS = 2147483648  # 2^31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_hash(key: Column | str) -> Column:
    """The masked 31-bit byte hash of a string key; a null key hashes as empty."""
    unsigned = F.transform(
        F.regexp_extract_all(F.hex(F.encode(F.coalesce(_col(key), F.lit("")), "UTF-8")),
                             F.lit("([0-9A-F]{2})"), 1),
        lambda b: F.conv(b, 16, 10).cast("int"),
    )
    return F.aggregate(
        unsigned,
        F.lit(1).cast("bigint"),
        lambda h, b: F.pmod(h * 31 + F.when(b >= 128, b - 256).otherwise(b), F.lit(_MASK_MODULUS)),
    )


def hash_bucket(key: Column | str, n: int) -> Column:
    """Output file number in 0..n-1 for a string key."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return (text_hash(key) % n).cast("int")

"""Stable hash buckets: a record lands in the same bucket in every run and on
every engine that implements MD5."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def md5_bucket(key: Column | str, salt: str = "42", modulo: int = 100) -> Column:
    """First 8 hex digits of md5('<salt>:' || key), read unsigned, modulo ``modulo``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (value % F.lit(modulo)).cast("int")

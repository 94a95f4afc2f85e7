"""Webhook signature verification."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.nulls import non_empty, fill_null

# SHA-256 block size and the HMAC ipad and opad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_MASK = 0x36
_OUTER_MASK = 0x5C


def hmac_sha256(spark: SparkSession, message: Column, secret: str) -> Column:
    """Compute the HMAC-SHA256 of the message's UTF-8 bytes.

    The key is passed as a scalar subquery because a literal would leak into query plans and event logs.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )

    def hash_with_key(mask: int, data: Column) -> Column:
        masked_key_df = spark.createDataFrame(
            pa.table({"key": [bytes(byte ^ mask for byte in key)]})
        )
        return F.unhex(F.sha2(F.concat(masked_key_df.scalar(), data), 256))

    return hash_with_key(
        _OUTER_MASK, hash_with_key(_INNER_MASK, message.cast("binary"))
    )


def check_signature(
    spark: SparkSession, body: Column, signature: Column, secret: str
) -> Column:
    """Return 'valid' if the signature is the body's base64 HMAC, 'missing' if null or empty, else 'invalid'."""
    expected = F.base64(hmac_sha256(spark, fill_null(body, ""), secret))
    return (
        F.when(non_empty(signature).isNull(), "missing")
        .when(signature == expected, "valid")
        .otherwise("invalid")
    )

"""Tokens in place of cardholders and cards, which only the holder of a secret can tie to them.

Tokens are HMAC-SHA-256 digests, computed by column functions.  The key comes
in through a one-row table instead of literals, so it shows in no query plan,
log or error message.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Block size of SHA-256 in bytes.
BLOCK = 64
LEAST_SECRET = 16


def padded_keys(secret: str) -> tuple[bytearray, bytearray]:
    """The inner and outer keys of an HMAC with SHA-256."""
    key = secret.encode()
    if len(key) < LEAST_SECRET:
        raise ValueError(f"the secret needs at least {LEAST_SECRET} bytes")
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key)


def token(text: Column) -> Column:
    """HMAC of a text under the keys in the columns ``_inner`` and ``_outer``, in hexadecimal digits."""
    inside = F.unhex(F.sha2(F.concat(F.col("_inner"), text.cast("binary")), 256))
    return F.sha2(F.concat(F.col("_outer"), inside), 256)


def _marked(column: str) -> Column:
    """A text that tells null, empty and all other values apart."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def pseudonymise(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with ``user_token`` and ``card_token`` in place of ``User`` and ``Card``.

    Equal users have equal tokens, and so have equal cards of equal users, in
    every export made with the same secret.
    """
    keys = df.sparkSession.createDataFrame([padded_keys(secret)], "_inner binary, _outer binary")
    user = _marked("User")
    # The length keeps user "1" with card "23" apart from user "12" with card "3".
    card = F.concat(F.lit("card:"), F.char_length(user).cast("string"), F.lit(":"), user, _marked("Card"))
    others = [c for c in df.columns if c not in ("User", "Card")]
    # One row for all, so this adds two columns and no rows.
    return df.crossJoin(F.broadcast(keys)).select(
        token(F.concat(F.lit("user:"), user)).alias("user_token"), token(card).alias("card_token"), *others
    )

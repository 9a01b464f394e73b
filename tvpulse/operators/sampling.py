"""Pseudonymisation and whole-entity sampling for sharing and development runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def pseudonym(col: Column, salt: str = "") -> Column:
    """First 16 lowercase hex digits of SHA-256 of the id's UTF-8 text; NULL stays NULL."""
    text = col.cast("string")
    if salt:
        text = F.when(text.isNotNull(), F.concat(F.lit(salt), text))
    return F.substring(F.sha2(text, 256), 1, 16)


def pseudonymize(df: DataFrame, column: str = "user_id", salt: str = "", name: str = "anon_user_id", keep_position: bool = False) -> DataFrame:
    """Replace a raw id column by its pseudonym; the raw value is not kept.

    ``keep_position`` puts the pseudonym where the raw id was; otherwise it is
    the last column.
    """
    anon = pseudonym(F.col(column), salt).alias(name)
    if keep_position:
        return df.select(*[anon if c == column else F.col(c) for c in df.columns])
    return df.select(*[F.col(c) for c in df.columns if c != column], anon)


def choose_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Up to n distinct non-null keys, fixed by the seed and independent of partitioning.

    Keys are ranked by a seeded 64-bit hash (the key itself breaks hash ties)
    and the first n kept: a distributed top-n, never a collect.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def sample_whole(df: DataFrame, key: str, n: int = 200, seed: int = 0) -> DataFrame:
    """Every row of up to n seeded-chosen keys, repeats included."""
    chosen = choose_keys(df, key, n, seed)
    return df.join(chosen, key, "left_semi").select(*df.columns)

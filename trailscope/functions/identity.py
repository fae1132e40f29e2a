"""Who made a call: the identity key used across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENTITY_FIELDS = ["principal_id", "identity_arn", "access_key_id"]


def identity_key() -> Column:
    """(principal_id, identity_arn, access_key_id), nulls equal.

    When all three are null (service calls), the key is (identity_type,
    invoked_by) instead, so that different calling services stay apart.
    """
    all_null = F.col("principal_id").isNull() & F.col("identity_arn").isNull() & F.col(
        "access_key_id").isNull()
    return F.struct(
        F.col("principal_id").alias("p"),
        F.col("identity_arn").alias("a"),
        F.col("access_key_id").alias("k"),
        F.when(all_null, F.col("identity_type")).alias("t"),
        F.when(all_null, F.col("invoked_by")).alias("i"),
    )


# Separator between key parts, and the stand-in for a null part, in the key's text form.
KEY_SEPARATOR = "\u001f"
NULL_PART = "\u0001"


def identity_key_text() -> Column:
    """The identity key as one string (nulls kept apart from values), for sketches.

    Hashing the struct itself would skip null fields and make keys such as
    (null, x) and (x, null) collide; the text form keeps the positions.
    """
    key = identity_key()
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(key.getField(f), F.lit(NULL_PART)) for f in "pakti"])


"""Mask personal data so that copies can still be joined and people still be counted."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorkit.functions.text import norm_email


def keyed_mask(value: Column, secret: bytes, purpose: str) -> Column:
    """A keyed digest: equal values have equal masks, which need the secret to compute.

    Null stays null. Masks of different ``purpose`` don't match each other. The secret travels
    inside the function, so query plans and event logs don't show it.
    """
    key = hmac.digest(secret, purpose.encode(), "sha256")

    @F.pandas_udf("string")
    def masks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield values.map(lambda v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return masks(value)


def mask_shoppers(shoppers: DataFrame, secret: bytes) -> DataFrame:
    """Shoppers with names, emails and keys masked, birthdays cut to the year and no notes.

    Emails that differ only in case or surrounding white space get the same mask.
    """
    masked = {c: keyed_mask(F.col(c), secret, c) for c in ("first_name", "last_name", "secure_key")}
    return shoppers.withColumns(masked | {
        "email": keyed_mask(norm_email(F.col("email")), secret, "email"),
        "birthday": F.trunc("birthday", "year"),
        "note": F.lit(None).cast("string")})

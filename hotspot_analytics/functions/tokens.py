"""Authorization tokens (``rhid``) issued when a payment settles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotspot_analytics.functions.text import js_trim


def rhid_for(token: Column, key: str) -> Column:
    """Lowercase hex SHA-256 of ``trim(token) + key + '\\n'``; NULL for an empty or NULL token.

    The emptiness test comes before trimming, so a token of blanks still hashes.  The key is a
    literal in the plan: never log plans built with a real key.
    """
    return F.when(
        F.coalesce(token, F.lit("")) != "",
        F.sha2(F.concat(js_trim(token), F.lit(key.strip()), F.lit("\n")), 256),
    )


def manual_rhid(event_ts: Column) -> Column:
    """Token written by a manual authentication: 'MANUAL_' + epoch milliseconds."""
    return F.concat(F.lit("MANUAL_"), F.unix_millis(event_ts).cast("string"))

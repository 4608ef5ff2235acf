"""Log ingestion: raw messages into typed rows, keeping bad ones with a ``reject_reason``.

Each function takes the log DataFrame (batch or streaming) and returns one row per message.
Rows with the same ``seq`` are stored copies of one message; batch callers pass
``dedupe=True`` (the default) so that each message is counted once.  Streaming callers
de-duplicate with state instead.  All parsing runs in JVM expressions.

Decoded blobs and parsed JSON get a column of their own, in a ``select`` before the one that reads
their fields: an expression used for several fields is otherwise evaluated once for each use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotspot_analytics.functions import jsonx
from hotspot_analytics.functions.text import JS_SPACE, ascii_lower, normalize_phone
from hotspot_analytics.sources.tables import one_per_message

HANDSHAKE_FIELDS = {"mac_address": "clientmac", "token": "hid", "gateway_hash": "gatewayname",
                    "client_ip": "clientip"}

# Forgiving base64 (as a browser's atob reads it): alphabet characters, optional padding that
# completes the last group of four, and never a single dangling character.
_BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"


def _is_base64(text: Column) -> Column:
    over = F.length(text) % 4
    return F.coalesce(text.rlike(_BASE64) & F.when(text.endswith("="), over == 0).otherwise(over != 1), F.lit(False))


ADMIN_ACTIONS = ("updateStatus", "updateProcessed", "addPackage", "editPackage", "deletePackage")


def _finish(df: DataFrame, dedupe: bool) -> DataFrame:
    return one_per_message(df) if dedupe else df


def _query_value(query: Column, key: str) -> Column:
    """First value of ``key`` in an '&'-separated query string, URL-decoded; '' when absent.

    '+' is a space, %XX sequences decode as UTF-8 and a '%' without two hex digits is literal.
    """
    raw = F.regexp_extract(query, rf"(?:^|&){key}(?:=([^&]*))?(?=&|\z)", 1)
    escaped = F.regexp_replace(raw, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), F.lit(""))


def ingest_handshakes(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Handshake blobs into device sightings (mac_address, token, gateway_hash, client_ip).

    The blob is base64 of 'key=value, key=value, ...' (URL-safe or space-mangled spellings are
    repaired first); bytes are read as ISO-8859-1.  Rejects: 'bad_base64', 'no_mac'.
    """
    fas = F.col("fas")
    for mangled, repaired in ((" ", "+"), ("-", "+"), ("_", "/")):
        fas = F.replace(fas, F.lit(mangled), F.lit(repaired))
    blobs = log.select("seq", "event_ts", F.regexp_replace(fas, r"[\t\n\f\r]", "").alias("_fas"))
    checked = blobs.select("seq", "event_ts", "_fas", _is_base64(F.col("_fas")).alias("_valid"))
    text = F.when(F.col("_valid"), F.decode(F.unbase64("_fas"), "ISO-8859-1"))
    decoded = checked.select("seq", "event_ts", "_valid", F.replace(text, F.lit(", "), F.lit("&")).alias("_q"))
    parsed = decoded.select("seq", "event_ts", "_valid",
                            *[_query_value(F.col("_q"), key).alias(name) for name, key in HANDSHAKE_FIELDS.items()])
    reason = F.when(~F.col("_valid"), F.lit("bad_base64")).when(F.col("mac_address") == "", F.lit("no_mac"))
    out = parsed.select(
        "seq", "event_ts",
        *[F.when(reason.isNull(), F.col(name)).alias(name) for name in HANDSHAKE_FIELDS],
        reason.alias("reject_reason"),
    )
    return _finish(out, dedupe)


def ingest_purchases(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Purchase requests with the canonical payer number and the provider's answer.

    accepted = ResponseCode is the JSON string "0"; checkout_id = CheckoutRequestID as text.
    A NULL phone is rejected ('no_phone').
    """
    resp = F.col("_response")
    pkg = F.trim(F.col("pkg"))
    out = log.withColumn("_response", jsonx.parse(F.col("response"))).select(
        "seq", "event_ts",
        normalize_phone(F.col("phone")).alias("phone"),
        F.col("mac").alias("mac_address"),
        F.when(pkg.rlike(r"^[+-]?\d+$"), pkg.try_cast("bigint")).alias("package_id"),
        jsonx.as_text(jsonx.field(resp, "$.CheckoutRequestID")).alias("checkout_id"),
        jsonx.is_string_zero(jsonx.field(resp, "$.ResponseCode")).alias("accepted"),
        F.when(F.col("phone").isNull(), F.lit("no_phone")).alias("reject_reason"),
    )
    return _finish(out, dedupe)


def callback_columns(callback: Column) -> list[Column]:
    """checkout_id, success and reject_reason of a parsed callback; success needs ResultCode === 0."""
    checkout = jsonx.field(callback, "$.CheckoutRequestID")
    # Only an object has fields; the type of a whole value takes longer to tell.
    ok = checkout.isNotNull() | jsonx.is_object(callback)
    return [
        jsonx.as_text(checkout).alias("checkout_id"),
        F.when(ok, jsonx.is_number_zero(jsonx.field(callback, "$.ResultCode"))).alias("success"),
        F.when(~ok, F.lit("bad_json")).alias("reject_reason"),
    ]


def _callbacks(log: DataFrame) -> DataFrame:
    return log.select("seq", "event_ts", jsonx.field(jsonx.parse(F.col("body")), "$.Body.stkCallback").alias("_callback"))


def ingest_callbacks(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Provider callbacks into (checkout_id, success)."""
    return _finish(_callbacks(log).select("seq", "event_ts", *callback_columns(F.col("_callback"))), dedupe)


def ingest_receipts(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Callbacks as in :func:`ingest_callbacks`, with the amount and phone that the provider reports.

    Both come from the first metadata item of their name; an amount must be a JSON number.
    """
    callback = F.col("_callback")
    items = F.try_variant_get(callback, "$.CallbackMetadata.Item", "array<variant>")

    def value(name: str) -> Column:
        named = F.filter(items, lambda item: jsonx.as_text(jsonx.field(item, "$.Name")) == name)
        return jsonx.field(F.get(named, F.lit(0)), "$.Value")

    amount = value("Amount")
    return _finish(_callbacks(log).select(
        "seq", "event_ts", *callback_columns(callback),
        F.when(jsonx.is_number(amount), F.try_variant_get(amount, "$", "decimal(18,2)")).alias("amount"),
        jsonx.as_text(value("PhoneNumber")).alias("phone")), dedupe)


def ack_tokens(payload: Column) -> Column:
    """Tokens of one acknowledgement payload '* <rhid> [<rhid> ...]' as a distinct array."""
    counts = F.coalesce(payload.startswith("*") & (F.length(payload) > 1), F.lit(False))
    body = F.regexp_replace(F.regexp_replace(payload, r"\*", ""), rf"^{JS_SPACE}+|{JS_SPACE}+$", "")
    pieces = F.filter(F.split(body, f"{JS_SPACE}+"), lambda t: t != "")
    return F.when(counts, F.array_distinct(pieces)).otherwise(F.array().cast("array<string>"))


def ingest_acks(log: DataFrame, dedupe: bool = True, with_rejects: bool = False) -> DataFrame:
    """Router acknowledgements into one row per (seq, rhid).

    With ``with_rejects`` the payloads that name no token are returned as well, with
    ``rhid`` NULL and reject_reason 'no_token' (the quarantine).
    """
    base = log.select("seq", "event_ts", ack_tokens(F.col("payload")).alias("_tokens"))
    if dedupe:
        base = one_per_message(base)
    good = base.select("seq", "event_ts", F.explode("_tokens").alias("rhid"))
    if not with_rejects:
        return good
    bad = base.filter(F.size("_tokens") == 0).select(
        "seq", "event_ts", F.lit(None).cast("string").alias("rhid"), F.lit("no_token").alias("reject_reason"))
    return good.withColumn("reject_reason", F.lit(None).cast("string")).unionByName(bad)


def ingest_heartbeats(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Heartbeats into (gateway_hash, event_ts); rejects 'bad_json' and 'no_gateway'."""
    v, gw = F.col("_body"), F.col("_gateway")
    name = F.when(jsonx.is_string(gw), F.try_variant_get(gw, "$", "string"))
    # Only an object has fields; the type of a whole value takes longer to tell.
    reason = F.when(gw.isNull() & ~jsonx.is_object(v), F.lit("bad_json")).when(F.coalesce(name, F.lit("")) == "", F.lit("no_gateway"))
    parsed = log.select("seq", "event_ts", jsonx.parse(F.col("body")).alias("_body")).withColumn("_gateway", jsonx.field(v, "$.gateway_hash"))
    out = parsed.select("seq", "event_ts", F.when(reason.isNull(), name).alias("gateway_hash"), reason.alias("reject_reason"))
    return _finish(out, dedupe)


def _admin_columns(v: Column) -> dict[str, Column]:
    def num(path, dtype):
        return jsonx.number_or_numeric_text(jsonx.field(v, path), dtype)

    return {
        "mac": jsonx.as_text(jsonx.field(v, "$.mac")),
        "status": jsonx.as_text(jsonx.field(v, "$.status")),
        "payment_id": num("$.paymentId", "bigint"),
        "processed": F.when(jsonx.js_truthy(jsonx.field(v, "$.processed")), F.lit(1)).otherwise(F.lit(0)),
        "package_id": num("$.id", "bigint"),
        "name": jsonx.as_text(jsonx.field(v, "$.name")),
        "amount": num("$.amount", "decimal(18,2)"),
        "duration_hours": num("$.duration", "decimal(9,2)"),
        "upload_rate": num("$.upload", "int"),
        "download_rate": num("$.download", "int"),
    }


# Which change columns each admin action carries; the others stay NULL.
ADMIN_ACTION_COLUMNS = {
    "updateStatus": ("mac", "status"),
    "updateProcessed": ("payment_id", "processed"),
    "addPackage": ("name", "amount", "duration_hours", "upload_rate", "download_rate"),
    "editPackage": ("package_id", "name", "amount", "duration_hours", "upload_rate", "download_rate"),
    "deletePackage": ("package_id",),
}


def ingest_admin_actions(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Admin dashboard actions into typed change rows; rejects 'bad_json' and 'unknown_action'."""
    v = jsonx.parse(F.col("body"))
    act = jsonx.field(v, "$.action")
    action = F.when(jsonx.is_string(act), F.try_variant_get(act, "$", "string"))
    known = F.coalesce(action.isin(*ADMIN_ACTIONS), F.lit(False))
    reason = F.when(~jsonx.is_object(v), F.lit("bad_json")).when(~known, F.lit("unknown_action"))
    cols = _admin_columns(v)
    projected = []
    for name, expr in cols.items():
        users = [a for a, used in ADMIN_ACTION_COLUMNS.items() if name in used]
        projected.append(F.when(reason.isNull() & action.isin(*users), expr).alias(name))
    out = log.select("seq", "event_ts", F.when(reason.isNull(), action).alias("action"), *projected,
                     reason.alias("reject_reason"))
    return _finish(out, dedupe)


def validate_package_changes(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Package add/edit requests checked as the dashboard form does.

    A request with an id is an 'edit', otherwise an 'add'.  Rejects 'missing_field' (name,
    amount or duration missing, null or '') and 'bad_number'; blank rates become 0.
    """
    v = jsonx.parse(F.col("body"))
    act = jsonx.field(v, "$.action")
    action = F.when(jsonx.is_object(v) & jsonx.is_string(act), F.try_variant_get(act, "$", "string"))
    requests = log.select("seq", "event_ts", F.col("body")).filter(action.isin("addPackage", "editPackage"))
    v = jsonx.parse(F.col("body"))

    def raw(path):
        return jsonx.field(v, path)

    def num(path, dtype):
        return jsonx.number_or_numeric_text(raw(path), dtype)

    def rate(path):
        return F.when(jsonx.blank(raw(path)), F.lit(0)).otherwise(num(path, "int"))

    package_id = num("$.id", "bigint")
    missing = jsonx.blank(raw("$.name")) | jsonx.blank(raw("$.amount")) | jsonx.blank(raw("$.duration"))
    bad = num("$.amount", "decimal(18,2)").isNull() | num("$.duration", "decimal(9,2)").isNull()
    has_id = ~jsonx.blank(raw("$.id"))
    out = requests.select(
        "seq",
        F.when(has_id, F.lit("edit")).otherwise(F.lit("add")).alias("change"),
        package_id.alias("package_id"),
        jsonx.as_text(raw("$.name")).alias("name"),
        num("$.amount", "decimal(18,2)").alias("amount"),
        num("$.duration", "decimal(9,2)").alias("duration_hours"),
        rate("$.upload").alias("upload_rate"),
        rate("$.download").alias("download_rate"),
        F.when(missing, F.lit("missing_field")).when(bad, F.lit("bad_number")).alias("reject_reason"),
    )
    return _finish(out, dedupe)


def ingest_auth_feed(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Captured feed lines '* rhid minutes up down 0 0 mac' into grant rows, as the router reads them.

    Lines must start with '*'; fields split on runs of spaces and tabs.  The MAC loses CR, LF and
    spaces and is lower-cased; lines whose MAC is then '' or 'n/a' are dropped.
    """
    parts = F.split(F.regexp_replace(F.col("line"), r"^[ \t]+", ""), r"[ \t]+")

    def fld(i):
        return F.coalesce(F.get(parts, i - 1), F.lit(""))

    def integer(i, dtype):
        f = fld(i)
        return F.when(f.rlike(r"^[+-]?\d+\z"), f.try_cast(dtype))

    mac = ascii_lower(F.regexp_replace(fld(8), r"[\r\n ]", ""))
    out = (
        log.filter(F.col("line").startswith("*"))
        .select("seq", "event_ts", "gateway_hash", fld(2).alias("rhid"), integer(3, "bigint").alias("minutes"),
                integer(4, "int").alias("upload_rate"), integer(5, "int").alias("download_rate"),
                mac.alias("mac_address"))
        .filter(~F.col("mac_address").isin("", "n/a"))
    )
    return _finish(out, dedupe)


def ingest_router_clients(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Router client snapshots with the matching key: lower-cased MAC and state."""
    out = log.select("seq", "event_ts", "gateway_hash", "mac_address", "state",
                     ascii_lower(F.col("mac_address")).alias("mac_key"),
                     (ascii_lower(F.col("state")) == "authenticated").alias("authenticated"))
    return _finish(out, dedupe)

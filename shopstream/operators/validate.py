"""Validation of posted event bodies and their encoding for the topic.

Each body is parsed once into VARIANT and every rule is a Column
expression, so validation runs in whole-stage code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import jsonkinds as J
from shopstream.operators.decode import KNOWN_ACTIONS

# Field order of an event; errors are listed in this order.
EVENT_FIELDS = ["user_id", "url", "action", "session_id", "timestamp", "amount"]
EVENT_SCHEMA = ("user_id bigint, url string, action string, session_id string, "
                "timestamp bigint, amount double")


def _content_type_ok(ct: Column) -> Column:
    media = F.lower(F.trim(F.substring_index(ct, ";", 1)))
    return ct.isNull() | (media == "application/json")


def validate_requests(requests: DataFrame, require_amount: bool = False) -> DataFrame:
    """Verdict, typed event and rejection reasons for every request.

    ``errors`` is ``['body']`` when the body is not a JSON object or the
    content type is neither absent nor application/json; otherwise it lists
    the failing fields in event field order. Typed fields are filled only for
    accepted requests. With ``require_amount`` a purchase must carry an
    amount.
    """
    body = F.col("body")
    parsed = requests.withColumn(
        "_v", F.when(_content_type_ok(F.col("content_type")) & J.starts_as_object(body),
                     J.parse_json_text(body)))
    parsed = J.with_field_kinds(parsed, "_v", EVENT_FIELDS)
    v = F.col("_v")

    def fv(name: str) -> Column:
        return F.col(f"_f_{name}")

    def fk(name: str) -> Column:
        return F.col(f"_f_{name}_k")

    user_id = J.typed(fv("user_id"), fk("user_id"), "lenient_integer")
    ts = J.typed(fv("timestamp"), fk("timestamp"), "lenient_integer")
    url = J.typed(fv("url"), fk("url"), "string")
    action = J.typed(fv("action"), fk("action"), "string")
    session_id = J.typed(fv("session_id"), fk("session_id"), "string")
    amount_kind = fk("amount")
    amount_text = F.try_variant_get(fv("amount"), "$", "string")
    amount = (F.when(F.regexp_like(amount_kind, F.lit(J.NUMBER_KIND_PATTERN)),
                     F.try_variant_get(fv("amount"), "$", "double"))
              .when((amount_kind == "STRING") & J.is_numeric_text(amount_text),
                    F.trim(amount_text).try_cast("double")))
    amount = F.when(F.abs(amount) < F.lit(float("inf")), amount)  # JSON has no way to publish others
    amount_ok = fv("amount").isNull() | (amount_kind == "VOID") | amount.isNotNull()
    if require_amount:
        amount_ok = amount_ok & ~((action == "purchase") & amount.isNull())
    checks = [
        ("user_id", user_id.isNotNull()),
        ("url", url.isNotNull()),
        ("action", F.coalesce(action.isin(KNOWN_ACTIONS), F.lit(False))),
        ("session_id", session_id.isNotNull()),
        ("timestamp", F.coalesce(ts.between(J.MIN_EPOCH_SECONDS, J.MAX_EPOCH_SECONDS), F.lit(False))),
        ("amount", amount_ok),
    ]
    field_errors = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))
    typed = parsed.select(
        *requests.columns, user_id.alias("_user_id"), url.alias("_url"), action.alias("_action"),
        session_id.alias("_session_id"), ts.alias("_timestamp"), amount.alias("_amount"),
        F.when(v.isNull(), F.array(F.lit("body"))).otherwise(field_errors).alias("errors"))
    accepted = F.size("errors") == 0
    return typed.select(
        *[c for c in requests.columns if c not in ("body",)], "body",
        accepted.alias("accepted"), "errors",
        *[F.when(accepted, F.col(f"_{name}")).alias(name) for name in EVENT_FIELDS])


def event_json(df: DataFrame) -> Column:
    """JSON text of an accepted event with exactly the six event keys in
    order; a missing amount is written as null. Non-ASCII text is kept."""
    return F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})


def rejected_daily(verdicts: DataFrame) -> DataFrame:
    """Rejected requests per (UTC day of receipt, reason); a request with
    several reasons counts once under each."""
    from shopstream.functions.timeutil import utc_date

    # Accepted requests have no errors, so the explode drops them without a
    # filter that Catalyst would push into (and repeat) the JSON parsing.
    return (verdicts
            .select(utc_date(F.col("received_at")).alias("day"),
                    F.explode(F.array_distinct("errors")).alias("error"))
            .groupBy("day", "error").agg(F.count(F.lit(1)).alias("n_requests")))


def retries_daily(requests: DataFrame, within_seconds: float = 30.0) -> DataFrame:
    """Per UTC day of receipt: requests, and retries -- requests whose body
    repeats, byte for byte, the body of the previous request with that body
    received at most ``within_seconds`` earlier (clients resend after a
    timeout under a new request id). Null bodies are never retries.

    The previous request with the same body comes from the hour-bucketed
    lag, so a body sent very often (an empty object, say) is spread over
    many tasks instead of one.
    """
    from shopstream.functions.timeutil import utc_date
    from shopstream.operators.asof import previous_in_key

    keyed = requests.select("request_id", "received_at", F.sha2(F.col("body"), 256).alias("_body"))
    paired = previous_in_key(keyed, ["_body"], "received_at", "request_id", F.col("received_at"), "_prev")
    gap = (F.unix_micros("received_at") - F.unix_micros("_prev")) / F.lit(1_000_000)
    retry = F.col("_body").isNotNull() & F.col("_prev").isNotNull() & (gap <= within_seconds)
    return (paired.groupBy(utc_date(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(retry).alias("n_retries")))

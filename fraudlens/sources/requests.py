"""Prediction request bodies: JSON text to typed request fields.

A body must be a JSON object.  Numeric keys default to 0.0 when absent, keep a
JSON null as null, take numbers as they are and accept strings holding a plain
decimal number; anything else marks the request 'invalid number'.  Text keys
default to the service's values when absent, keep strings exactly and turn
other JSON values into their JSON text.  Parsing uses Spark's VARIANT type to
tell JSON types apart; of a repeated key the last value wins.  The parser ignores
what follows a complete object, so a body must also parse as a part of an array
and of another object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.schema import (MODEL_NAMES, REQUEST_DEFAULT_CATEGORY, REQUEST_DEFAULT_DATE,
                              REQUEST_DEFAULT_TIME)

NUMERIC_KEYS = ["amount", "balance_before", "balance_after"]
TEXT_KEYS = {
    "transaction_time": REQUEST_DEFAULT_TIME,
    "transaction_date": REQUEST_DEFAULT_DATE,
    "transaction_type": REQUEST_DEFAULT_CATEGORY,
    "account_type": REQUEST_DEFAULT_CATEGORY,
    "payment_method": REQUEST_DEFAULT_CATEGORY,
    "device_type": REQUEST_DEFAULT_CATEGORY,
    "location": REQUEST_DEFAULT_CATEGORY,
}
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INVALID_PAYLOAD = "invalid payload"
INVALID_NUMBER = "invalid number"
REQUEST_FIELDS = ["model_requested"] + NUMERIC_KEYS + list(TEXT_KEYS)


def _get(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _numeric(v: Column, fallback: Column, present: Column, key: str) -> tuple[Column, Column]:
    """(value, bad) for a numeric key."""
    item = _get(v, key)
    kind = F.schema_of_variant(item)
    text = F.trim(F.try_variant_get(v, f"$.{key}", "string"))
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    from_variant_value = (F.when(kind == "VOID", F.lit(None).cast("double"))
                          .when(is_number, F.try_variant_get(v, f"$.{key}", "double"))
                          .when((kind == "STRING") & text.rlike(PLAIN_NUMBER), text.try_cast("double")))
    from_variant_bad = ~((kind == "VOID") | is_number | ((kind == "STRING") & text.rlike(PLAIN_NUMBER)))
    raw = F.trim(fallback)
    fallback_ok = fallback.isNull() | raw.rlike(PLAIN_NUMBER) | raw.rlike(JSON_NUMBER)
    value = (F.when(~present, F.lit(0.0))
             .when(v.isNotNull(), from_variant_value)
             .otherwise(F.when(fallback_ok, raw.try_cast("double"))))
    bad = (F.when(~present, F.lit(False))
           .when(v.isNotNull(), from_variant_bad)
           .otherwise(~fallback_ok))
    return value, F.coalesce(bad, F.lit(False))


def _text(v: Column, fallback: Column, present: Column, key: str, default: str) -> Column:
    item = _get(v, key)
    kind = F.schema_of_variant(item)
    from_variant_value = (F.when(kind == "VOID", F.lit(None).cast("string"))
                          .when(kind == "STRING", F.try_variant_get(v, f"$.{key}", "string"))
                          .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), fallback)
                          .otherwise(F.to_json(item)))
    return (F.when(~present, F.lit(default))
            .when(v.isNotNull(), from_variant_value)
            .otherwise(fallback))


def parse_requests(requests: DataFrame, body: str = "body", model: str = "model",
                   keep: tuple[str, ...] = ("request_id", "received_at")) -> DataFrame:
    """Typed request fields with the service defaults and an ``error`` column."""
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    strict = (F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))).isNotNull()
              & F.try_parse_json(F.concat(F.lit('{"b":'), F.col(body), F.lit("}"))).isNotNull())
    keys = F.when(strict, F.json_object_keys(F.col(body)))
    v = F.try_parse_json(F.col(body))
    struct_schema = ", ".join(f"{k} string" for k in NUMERIC_KEYS + list(TEXT_KEYS))
    loose = F.from_json(F.col(body), struct_schema)
    staged = requests.select(*keep, F.col(model).alias("__model"), keys.alias("__keys"), v.alias("__v"),
                             loose.alias("__s"))
    vcol, kcol = F.col("__v"), F.col("__keys")
    values, bads = {}, []
    for k in NUMERIC_KEYS:
        val, bad = _numeric(vcol, F.col(f"__s.{k}"), F.array_contains(kcol, k), k)
        values[k] = val
        bads.append(bad)
    for k, default in TEXT_KEYS.items():
        values[k] = _text(vcol, F.col(f"__s.{k}"), F.array_contains(kcol, k), k, default)
    any_bad = bads[0]
    for b in bads[1:]:
        any_bad = any_bad | b
    error = (F.when(kcol.isNull(), F.lit(INVALID_PAYLOAD))
             .when(any_bad, F.lit(INVALID_NUMBER)))
    model_requested = F.when(F.col("__model").isin(*MODEL_NAMES), F.col("__model"))
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return staged.select(
        *keep,
        model_requested.alias("model_requested"),
        *[F.when(ok, values[k]).cast("double").alias(k) for k in NUMERIC_KEYS],
        *[F.when(ok, values[k]).cast("string").alias(k) for k in TEXT_KEYS],
        "error",
    )

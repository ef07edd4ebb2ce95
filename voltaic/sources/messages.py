"""Reader for the broker message stream and its per-kind JSON payloads.

Every message row carries a ``kind`` and a JSON ``payload``; each kind has a
declared payload schema (``voltaic.functions.schemas.MESSAGE_SCHEMAS``), so a
payload is parsed without inference and a filter on ``kind`` reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions.columns import json_nan_to_null
from voltaic.functions.schemas import MESSAGE_SCHEMAS, REQUIRED_FIELDS
from voltaic.sources.tables import read_table

KINDS = list(MESSAGE_SCHEMAS)


def broker_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "broker_messages")


def of_kind(messages: DataFrame, kind: str) -> DataFrame:
    """Messages of one kind with the payload parsed into ``p`` (NaN values read as NULL)."""
    parsed = F.from_json(json_nan_to_null("payload"), MESSAGE_SCHEMAS[kind])
    return messages.filter(F.col("kind") == F.lit(kind)).withColumn("p", parsed)


def is_json_object(payload: str | Column) -> Column:
    """True when the payload is one JSON object (NaN tokens allowed)."""
    c = F.col(payload) if isinstance(payload, str) else payload
    parsed = F.from_json(c, "_c string, _x string", {"columnNameOfCorruptRecord": "_c", "mode": "PERMISSIVE"})
    return F.coalesce(F.trim(c).startswith("{") & F.trim(c).endswith("}") & parsed["_c"].isNull(), F.lit(False))


def has_key(payload: str | Column, key: str) -> Column:
    """Whether the JSON object has the key ``key`` itself, with any value."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.array_contains(F.json_object_keys(json_nan_to_null(c)), key), F.lit(False))


def payload_valid(kind: str | Column = "kind", payload: str | Column = "payload") -> Column:
    """True when the kind is known, the payload is a JSON object and every
    field the kind requires is present."""
    k = F.col(kind) if isinstance(kind, str) else kind
    check = F.lit(False)
    for name, fields in REQUIRED_FIELDS.items():
        ok = F.lit(True)
        for f in fields:
            ok = ok & has_key(payload, f)
        check = F.when(k == F.lit(name), ok).otherwise(check)
    return k.isin(*KINDS) & is_json_object(payload) & check

"""Reader for the wholesale run log and its JSON observations.

Each log row holds the step's rewards, the observation as a JSON document and
the packed bids. The observation is parsed once with a declared schema (no
schema inference pass over the data), NaN tokens become NULL, and older layouts
are migrated to the current one: a missing ``customer_change`` becomes 0 and
each missing order-book vector becomes 24 zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.columns import json_nan_to_null, nan_to_null
from voltaic.functions.schemas import ORDER_BOOK_VECTORS, WHOLESALE_OBS
from voltaic.sources.tables import doubles_nan_to_null, read_table

_CORRUPT = "_corrupt_record"
_OBS_PARSE = T.StructType(WHOLESALE_OBS.fields + [T.StructField(_CORRUPT, T.StringType(), True)])


def wholesale_log(spark: SparkSession, root: str) -> DataFrame:
    """The wholesale log with its declared schema; NaN doubles become NULL."""
    return doubles_nan_to_null(read_table(spark, root, "wholesale_log"))


def parse_observation(c: str | Column) -> Column:
    """The observation JSON as a struct, with NaN read as NULL everywhere
    (NaN tokens are rewritten as null in the text before parsing).

    The struct carries ``_corrupt_record``, set when the text is not JSON; a
    JSON document always yields a struct and a blank text none, which is the parse test.
    """
    raw = F.from_json(json_nan_to_null(c), _OBS_PARSE, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})
    fields = []
    for f in WHOLESALE_OBS.fields:
        v = raw[f.name]
        if isinstance(f.dataType, T.DoubleType):
            v = nan_to_null(v)
        fields.append(v.alias(f.name))
    fields.append((raw.isNotNull() & raw[_CORRUPT].isNull()).alias("parsed"))
    return F.struct(*fields)


def with_observation(log: DataFrame, col: str = "observation", out: str = "obs") -> DataFrame:
    """Adds the parsed observation ``out`` and ``parsed`` (false when it is not JSON)."""
    d = log.withColumn(out, parse_observation(col))
    return d.withColumn("parsed", F.col(f"{out}.parsed"))


def migrate_observation(obs: str | Column = "obs") -> tuple[Column, Column]:
    """The observation in the current layout, and whether anything was filled."""
    o = F.col(obs) if isinstance(obs, str) else obs
    zeros = F.array_repeat(F.lit(0.0), 24)
    filled = [o["customer_change"].isNull()] + [o[v].isNull() for v in ORDER_BOOK_VECTORS]
    changes = {"customer_change": F.coalesce(o["customer_change"], F.lit(0.0))}
    changes.update({v: F.coalesce(o[v], zeros) for v in ORDER_BOOK_VECTORS})
    migrated = o
    for name, value in changes.items():
        migrated = migrated.withField(name, value)
    any_filled = F.lit(False)
    for f in filled:
        any_filled = any_filled | f
    return migrated, any_filled

"""Schema checks for JSON messages, as column expressions.

A message is valid when its value is one standard JSON object holding every
field of the schema, non-null. Text fields must be JSON strings and are kept
exactly. Integer fields accept JSON integers, numbers with a zero fraction,
booleans (1 and 0) and strings holding a decimal integer with optional
surrounding spaces and zero fraction, all within 32 bits. Unknown fields are
ignored and a repeated field takes its last value.

Everything runs as built-in expressions over Spark's variant type, so
validation stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A repeated key keeps its last value instead of voiding the document.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

EXACT_VARIANT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
INTEGER_TEXT = r"^\s*[+-]?[0-9]+(\.0+)?\s*$"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Reasons a message is rejected.
PARSE = "parse"
SCHEMA = "schema"


def allow_duplicate_keys(df: DataFrame) -> None:
    df.sparkSession.conf.set(DUPLICATE_KEYS_CONF, "true")


def _extracted(field: Column, kind: Column, integer: bool) -> list[Column]:
    """The field's text, number and flag, each extracted only for its own JSON kind.

    Integers and decimals are taken as text too, which keeps every digit of a fraction.
    """
    if not integer:
        return [F.when(kind == "STRING", F.try_variant_get(field, "$", "string"))]
    exact = (kind == "STRING") | kind.isin(*EXACT_VARIANT_TYPES) | kind.startswith("DECIMAL")
    text = F.when(exact, F.try_variant_get(field, "$", "string"))
    number = F.when(kind.isin("DOUBLE", "FLOAT"), F.try_variant_get(field, "$", "double"))
    flag = F.when(kind == "BOOLEAN", F.try_variant_get(field, "$", "boolean").cast("int"))
    return [text, number, flag]


def _integer(text: Column, number: Column, flag: Column) -> Column:
    """A 32-bit integer from whichever of text, number or flag the field held, else null."""
    whole_number = F.when(
        (number == F.floor(number)) & number.between(INT_MIN, INT_MAX), number.cast("int")
    )
    whole_text = F.when(
        text.rlike(INTEGER_TEXT), F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1).try_cast("int")
    )
    return F.coalesce(whole_text, whole_number, flag)


def checked_fields(messages: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``_reason`` and the schema's typed fields for a column ``value`` of JSON.

    The reason is null for a valid message, 'parse' when the value is null or
    not one JSON document, and 'schema' when it parses but breaks the schema.
    Typed fields are meaningful for valid messages.

    The work is staged so that each message is parsed once and each field
    looked up once: a parsed document referenced by many field checks would
    otherwise be parsed again for each of them.
    """
    names = [f.name for f in schema.fields]
    # The parser stops after the first document and ignores what follows. Text that is the only element of an array
    # and also a field's value is one document and nothing else.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("value"), F.lit("}")))
    parsed = messages.select(*keep, listed.alias("_listed"), as_field.isNotNull().alias("_closed")).select(
        *keep,
        F.try_variant_get(F.col("_listed"), "$[0]", "variant").alias("_doc"),
        (F.col("_closed") & F.try_variant_get(F.col("_listed"), "$[1]", "variant").isNull()).alias("_closed"),
    )
    # One pass over the document finds all fields. Documents other than objects have none of them.
    found = F.try_variant_get(F.col("_doc"), "$", f"struct<{', '.join(f'{n}: variant' for n in names)}>")
    fields = parsed.select(*keep, F.col("_doc").isNotNull().alias("_parsed"), "_closed", found.alias("_found")).select(
        *keep, "_parsed", "_closed", *[F.col(f"_found.{n}").alias(f"_v_{n}") for n in names]
    )
    kinds = fields.select(
        *keep,
        "_parsed",
        "_closed",
        *[F.col(f"_v_{n}") for n in names],
        *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in names],
    )
    parts = []
    for f in schema.fields:
        integer = isinstance(f.dataType, T.IntegerType)
        values = _extracted(F.col(f"_v_{f.name}"), F.col(f"_k_{f.name}"), integer)
        parts += [v.alias(f"_{tag}_{f.name}") for v, tag in zip(values, ["t", "n", "b"])]
    extracted = kinds.select(*keep, "_parsed", "_closed", *parts)
    typed = extracted.select(
        *keep,
        "_parsed",
        "_closed",
        *[
            (
                _integer(F.col(f"_t_{f.name}"), F.col(f"_n_{f.name}"), F.col(f"_b_{f.name}"))
                if isinstance(f.dataType, T.IntegerType)
                else F.col(f"_t_{f.name}")
            ).alias(f.name)
            for f in schema.fields
        ],
    )
    parsed_ok = F.col("value").isNotNull() & F.col("_parsed") & F.col("_closed")
    complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
    reason = F.when(~parsed_ok, F.lit(PARSE)).when(~complete, F.lit(SCHEMA))
    out = [*keep, "_reason", *names]
    # Emitting the checked rows through a generator makes them an operator's
    # output: a later filter on _reason then runs on the results instead of
    # being pushed down and evaluating every check a second time.
    return typed.select(F.inline(F.array(F.struct(*[F.col(c) for c in keep], reason.alias("_reason"), *names)))).select(
        *out
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over the cores when it leaves most of them idle.

    Parsing is CPU-bound; a table stored as one large row group would
    otherwise be parsed by one task. The shuffle pays off only where at least
    four times as many tasks can then work. Other inputs and streams are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores)


def validate_messages(messages: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """``keep`` columns, then ``_reason`` and the schema's typed fields, per message."""
    allow_duplicate_keys(messages)
    messages = spread(messages)
    keep = list(keep) + ([] if "value" in keep else ["value"])
    checked = checked_fields(messages, schema, keep)
    return checked.select(*[c for c in checked.columns if c in keep or c == "_reason" or c in schema.names])

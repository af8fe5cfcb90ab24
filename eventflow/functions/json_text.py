"""JSON-lines classing and field extraction with built-in variant functions.

A line is an *object* when, apart from JSON white space (space, tab, CR, LF) at either
end, it is exactly one valid JSON value (RFC 8259) and that value is an object; *other*
when that value is an array; otherwise *invalid*. Repeated keys are allowed and the last
occurrence counts.

``try_parse_json`` stops after the first value and ignores what follows, so the line is
parsed inside ``[<line>,"<md5 of line>"]``: only a line that is one complete value
leaves the hash as the array's second element. Repeated keys need the session setting
``spark.sql.variant.allowDuplicateKeys``, which :func:`allow_duplicate_keys` turns on.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KIND_OBJECT = "object"
KIND_OTHER = "other"
KIND_INVALID = "invalid"

# 'yyyy-MM-dd HH:mm:ss' with ASCII digits, nothing around it.
NEWS_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
NEWS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let the variant parser accept repeated object keys (the last one wins)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_whole(line: Column) -> Column:
    """VARIANT of the line's single JSON value, or null unless the line is exactly one value."""
    digest = F.md5(F.encode(line, "UTF-8"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == digest
    return F.when(F.coalesce(whole, F.lit(False)), F.variant_get(wrapped, "$[0]", "variant"))


def json_kind(value: Column) -> Column:
    """'object', 'other' (array) or 'invalid' for the output of :func:`parse_whole`."""
    t = F.schema_of_variant(value)
    return (F.when(t.startswith("OBJECT"), F.lit(KIND_OBJECT))
            .when(t.startswith("ARRAY"), F.lit(KIND_OTHER))
            .otherwise(F.lit(KIND_INVALID)))


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: array, boolean, null, number, object or string."""
    t = F.schema_of_variant(value)
    return (F.when(t.startswith("OBJECT"), F.lit("object"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


def integer_field(value: Column, path: str) -> Column:
    """BIGINT of a field written as a JSON integer within 64 bits, else null."""
    field = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.variant_get(field, "$", "bigint"))


def string_field(value: Column, path: str) -> Column:
    """Unescaped text of a field that is a JSON string, else null."""
    field = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def news_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of text exactly 'yyyy-MM-dd HH:mm:ss' naming a real date-time, else null."""
    fmt = F.lit(NEWS_TIME_FORMAT)
    exact = F.coalesce(text.rlike(NEWS_TIME_PATTERN), F.lit(False))
    real = F.try_to_timestamp(text, fmt).isNotNull()
    return F.when(exact & real, F.to_timestamp_ntz(text, fmt))

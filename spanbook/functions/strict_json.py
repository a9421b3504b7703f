"""Strict JSON parsing that rejects non-standard input Spark accepts by default."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_object(text: Column) -> Column:
    """Check that the text is exactly one complete JSON object. Never returns null.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array and followed by a sentinel derived from its hash. The sentinel is
    parsed as the second and last element only if the text was exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    parsed_sentinels = F.from_json(
        wrapped_json, "array<struct<seal:string>>", _STRICT_JSON_OPTIONS
    )["seal"]
    is_single_value = F.slice(parsed_sentinels, 2, 2) == F.array(sentinel)
    return F.coalesce(text.rlike(r"\A[ \t\r\n]*+\{") & is_single_value, F.lit(False))


def parse_fields(text: Column, schema: str) -> Column:
    """Parse the fields in ``schema``. A type mismatch sets only the affected field to null.

    Declare string fields as ``variant`` and read them with :func:`string_value`, because a
    ``string`` field would also coerce numbers and objects to text.
    """
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))

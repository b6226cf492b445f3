"""JSON helpers over Spark's variant type.

Values are read through ``try_parse_json`` / ``try_variant_get`` so numbers
keep their exact decimal digits (no pass through a double) and malformed
documents give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_array_items(c) -> Column:
    """The elements of a JSON array text as ``array<variant>``; NULL for NULL,
    malformed or non-array input. Use with ``posexplode`` to keep order."""
    return F.try_variant_get(F.try_parse_json(_col(c)), "$", "array<variant>")


def json_text(v, path: str) -> Column:
    """A field of a variant as text; NULL when absent."""
    return F.try_variant_get(_col(v), path, "string")


def json_decimal(v, path: str, dtype: str = "decimal(18,2)") -> Column:
    """A field read as an exact decimal from a JSON number or a numeric
    string; NULL when absent or not numeric (``true`` is not 1)."""
    kind = F.schema_of_variant(F.try_variant_get(_col(v), path, "variant"))
    return F.when(kind != "BOOLEAN", F.try_variant_get(_col(v), path, dtype))


def json_object_fields(c) -> Column:
    """Top-level fields of a JSON object text as ``map<string, variant>``;
    NULL for NULL, malformed or non-object input."""
    return F.try_variant_get(F.try_parse_json(_col(c)), "$", "map<string,variant>")


# A string, a bracket, a separator or a bare word (number, true, false, null).
_JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|[^\s{}\[\],:"]++'


def json_number_texts(c) -> Column:
    """The top-level number fields of a JSON object text, as an array of
    ``key`` and ``text`` in written order: parsed JSON keeps a number's value
    but not its digits (5.00 becomes 5). Meant for text that is known to be a
    JSON object; see :func:`json_object_fields`."""
    def read(state: Column, token: Column) -> Column:
        first, top = F.left(token, F.lit(1)), state["depth"] == 1
        string = first == '"'
        number = top & state["is_value"] & token.rlike("^-?[0-9]")
        return F.struct(
            (state["depth"] + F.when(first.isin("{", "["), 1).when(first.isin("}", "]"), -1).otherwise(0)).alias("depth"),
            F.when(top & string & ~state["is_value"], token).otherwise(state["key"]).alias("key"),
            F.when(top & (first == ":"), True).when(top & (first == ","), False).otherwise(state["is_value"]).alias("is_value"),
            F.when(number, F.array_append(state["found"], F.struct(state["key"].alias("key"), token.alias("text"))))
             .otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("key"), F.lit(False).alias("is_value"),
                     F.array().cast("array<struct<key:string,text:string>>").alias("found"))
    found = F.aggregate(F.regexp_extract_all(_col(c), F.lit(_JSON_TOKEN), F.lit(0)), start, read, lambda s: s["found"])
    return F.transform(found, lambda f: F.named_struct(
        F.lit("key"), F.try_variant_get(F.try_parse_json(f["key"]), "$", "string"), F.lit("text"), f["text"]))


def json_field_text(v, numbers, key) -> Column:
    """One field of a JSON object (``v``, a variant) as text: strings
    unquoted, JSON null as 'null', numbers with their digits as written (from
    ``numbers``, see :func:`json_number_texts`), and the rest as compact JSON.
    Of a repeated field the last value counts."""
    v, key = _col(v), _col(key) if not isinstance(key, str) else F.lit(key)
    kind = F.schema_of_variant(v)
    written = F.try_element_at(F.filter(_col(numbers), lambda f: f["key"] == key), F.lit(-1))["text"]
    return (F.when(F.is_variant_null(v), F.lit("null"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .when(json_is_number(v), written)
            .otherwise(F.to_json(v)))


def json_is_number(v) -> Column:
    """Whether a variant is a number."""
    kind = F.schema_of_variant(_col(v))
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def json_field_decimal(v, numbers, key, dtype: str = "decimal(18,2)") -> Column:
    """One field of a JSON object as an exact decimal, from a number or a
    numeric string, rounded half away from zero to the type's scale; NULL when
    it is neither or does not fit."""
    numeric = json_is_number(v) | (F.schema_of_variant(_col(v)) == "STRING")
    return F.when(numeric, json_field_text(v, numbers, key)).try_cast(dtype)

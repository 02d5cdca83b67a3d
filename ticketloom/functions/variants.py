"""Helpers for semi-structured JSON stored as Spark variants, as tracker fields can have any type.

These expressions nest deeply, so they are composed as SQL strings: each builder takes a variant
SQL expression and returns SQL for ``F.expr``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields that can hold a tracker object's value, in order of precedence.
VALUE_FIELDS = ("value", "name", "key")

# JSON values treated as empty.
EMPTY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")

# Spark stores a number such as 2.0 as this type and formats it without the fractional part.
_WHOLE_DECIMAL = r"\ADECIMAL\(([1-9]|1[0-8]),0\)"


def with_json_object(
    df: DataFrame, output_column: str, json_sql: str, schema: str
) -> DataFrame:
    """Parse text as ``schema`` into ``output_column``; null unless it is a single JSON object.

    Fields that do not fit their declared type are null. Duplicate keys keep their last value,
    for which this function enables ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores content after the first value, so wrap the text in an array ending with
    # its own hash as a sentinel. Text that closes or extends the array displaces the sentinel.
    sentinel = f"xxhash64({json_sql})"
    starts_with_brace = f"startswith(trim(LEADING ' \\t\\r\\n' FROM {json_sql}), '{{')"
    wrapped = f"if({starts_with_brace}, try_parse_json('[' || {json_sql} || ',' || {sentinel} || ']'), NULL)"
    is_single_object = (
        f"try_variant_get(`{output_column}`, '$[1]', 'bigint') = {sentinel}"
    )
    parsed = f"if({is_single_object}, try_variant_get(`{output_column}`, '$[0]', '{schema}'), NULL)"
    # A generator blocks predicate pushdown, which prevents later steps from reparsing the text.
    for expr in (wrapped, parsed):
        df = df.withColumn(output_column, F.expr(f"explode(array({expr}))"))
    return df


def get_json_field(value: str, *path: str) -> str:
    """Extract the value at a nested field path, or null if any part of the path is missing."""
    return f"try_variant_get({value}, '$.{'.'.join(path)}')"


def string_value(value: str) -> str:
    """Extract the value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def integer_value(value: str) -> str:
    """Extract the value if it is a JSON integer, otherwise null."""
    return (
        f"if(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def value_text(value: str) -> str:
    """Render strings unchanged, missing or empty values as ``''``, and others as compact JSON."""
    variant_type = f"schema_of_variant({value})"
    text = f"string({value})"
    return f"""
        CASE WHEN {variant_type} = 'STRING' THEN {text}
             WHEN {text} IS NULL OR {text} IN {EMPTY_VALUES} THEN ''
             WHEN {variant_type} RLIKE r'{_WHOLE_DECIMAL}' THEN {text} || '.0'
             ELSE {text} END"""


def json_type_name(value: str) -> str:
    """Get the JSON type name: null, boolean, number, string, list or object."""
    scalar_types = "'VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string'"
    type_map = f"map({scalar_types}, 'ARRAY', 'list', 'OBJECT', 'object')"
    variant_type = f"substring_index(schema_of_variant({value}), '<', 1)"
    return f"coalesce(try_element_at({type_map}, {variant_type}), 'number')"


def leaf_texts(value: str) -> str:
    """Flatten arbitrarily nested arrays and objects into the ``value_text`` of each scalar.

    Arrays expand to all their elements, and objects to their first non-null ``VALUE_FIELDS`` field.
    Each ``aggregate`` step unnests one level; the number of opening brackets bounds the depth.
    """
    as_array = "try_cast(node AS array<variant>)"
    is_scalar = f"{as_array} IS NULL AND try_cast(node AS struct<any: int>) IS NULL"
    fields = ", ".join(get_json_field("node", name) for name in VALUE_FIELDS)
    non_null_fields = f"filter(array({fields}), found -> found IS NOT NULL AND NOT is_variant_null(found))"
    children = f"transform(seen.nodes, node -> coalesce({as_array}, slice({non_null_fields}, 1, 1)))"
    texts = f"transform(filter(seen.nodes, node -> {is_scalar}), node -> {value_text('node')})"
    flattened = f"""
        aggregate(
            sequence(0, coalesce(regexp_count(string({value}), r'[\\[{{]'), 0)),
            struct(array({value}) AS nodes, cast(array() AS array<string>) AS texts),
            (seen, level) -> if(
                size(seen.nodes) = 0,
                seen,
                struct(flatten({children}) AS nodes, seen.texts || {texts} AS texts))).texts"""
    option_value = get_json_field(value, VALUE_FIELDS[0])
    return f"""
        CASE WHEN schema_of_variant({value}) = 'STRING' THEN array(string({value}))
             WHEN schema_of_variant({option_value}) = 'STRING' THEN array(string({option_value}))
             WHEN schema_of_variant({value}) = 'ARRAY<STRING>'
                  THEN array_compact(cast({value} AS array<string>))
             ELSE {flattened} END"""

"""Flattens a ticket's JSON fields into clean text columns."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    explode_outer,
    expr,
    get,
    isnotnull,
    size,
    transform,
    when,
)

from ticketloom.functions.dates import format_datetime, utc_month
from ticketloom.functions.text import (
    local_summary,
    normal_code,
    normal_vin,
    null_to_empty,
)
from ticketloom.functions.variants import (
    json_type_name,
    leaf_texts,
    get_json_field,
    string_value,
    value_text,
    with_json_object,
)
from ticketloom.schemas import FieldIds

TEXT_FIELDS = (
    "summary",
    "found_datetime",
    "frs",
    "tpv",
    "severity",
    "status",
    "program",
)


def _distinct_vins(texts: str) -> Column:
    multiple_vins = array_distinct(transform(texts, normal_vin))
    # Fast path: most tickets have one VIN, and avoiding a lambda lets that case use codegen.
    single_vin = array(normal_vin(get(texts, 0)))
    return array_remove(when(size(texts) == 1, single_vin).otherwise(multiple_vins), "")


class _FieldSpec(NamedTuple):
    """Extraction spec for a column: its ``FieldIds`` attribute, nested path, reader and cleaner."""

    field: str
    members: tuple[str, ...]
    read: Callable[[str], str]
    clean: Callable[[str], Column] = col


_FIELD_SPECS = {
    "summary": _FieldSpec(
        "summary", (), string_value, lambda text: null_to_empty(local_summary(text))
    ),
    "found_datetime": _FieldSpec(
        "found_datetime",
        (),
        string_value,
        lambda text: null_to_empty(format_datetime(text)),
    ),
    "frs": _FieldSpec("frs", ("fields", "summary"), value_text, normal_code),
    "tpv": _FieldSpec("tpv", (), value_text, normal_code),
    "severity": _FieldSpec("severity", ("value",), string_value),
    "status": _FieldSpec("status", ("name",), string_value),
    "program": _FieldSpec("program", ("value",), string_value),
    "vins": _FieldSpec("vin", (), leaf_texts, _distinct_vins),
    "whole_vin": _FieldSpec("vin", (), value_text, normal_vin),
}


def with_fields(
    records: DataFrame, *names: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Extract the named columns from the ``fields`` variant, or from ``fields_json`` if absent.

    Supports ``TEXT_FIELDS`` plus ``vins`` (the distinct VINs in the VIN field, whatever its JSON
    structure) and ``whole_vin`` (that field as a single string). Missing severity, status and
    program values are null; other missing strings are ``''``. Also adds ``readable``, which is true
    if the fields parse as a JSON object.
    """
    specs = {name: _FIELD_SPECS[name] for name in names}
    ids = {spec.field: getattr(field_ids, spec.field) for spec in specs.values()}
    schema = (
        "struct<"
        + ", ".join(f"`{field}`: variant" for field in sorted({*ids.values()}))
        + ">"
    )
    if "fields" in records.columns:
        records = records.withColumn("fields", col("fields").try_cast(schema))
    else:
        records = with_json_object(records, "fields", "fields_json", schema)

    raw_columns = {"readable": isnotnull("fields")}
    for name, spec in specs.items():
        value = f"fields.`{ids[spec.field]}`"
        raw_columns[name] = expr(
            spec.read(get_json_field(value, *spec.members) if spec.members else value)
        )
    cleaned_columns = {name: spec.clean(name) for name, spec in specs.items()}
    return records.withColumns(raw_columns).withColumns(cleaned_columns).drop("fields")


def profile_field_types(records: DataFrame) -> DataFrame:
    """Count the JSON types of each field per month to detect schema drift in the tracker."""
    json_type = expr(f"if(readable, {json_type_name('value')}, 'unreadable') AS shape")
    return (
        with_json_object(records, "fields", "fields_json", "map<string, variant>")
        .withColumns(
            {"fetch_month": utc_month("fetched_at"), "readable": isnotnull("fields")}
        )
        .select("*", explode_outer("fields"))
        .where("key IS NOT NULL OR NOT readable")
        .groupBy("fetch_month", null_to_empty("key").alias("field_name"), json_type)
        .agg(count("*").alias("records"), F.min("record_id").alias("first_record_id"))
    )

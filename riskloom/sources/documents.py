"""Column-oriented JSON serialization for document stores: ``{"column": {"row key": value}}``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    create_map,
    expr,
    from_json,
    inline,
    map_from_arrays,
    map_values,
    map_zip_with,
    struct,
    to_json,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from riskloom.operators.ranking import with_random_row_numbers


def to_column_documents(
    df: DataFrame, key_column: str, rows_per_document: int = 1000
) -> DataFrame:
    """Serialize rows into a ``document`` column of JSON strings. ``key_column`` must be unique."""
    value_columns = [name for name in df.columns if name != key_column]
    numbered_df = with_random_row_numbers(
        df.select(key_column, struct("*").alias("row")), key_column
    )
    grouped_df = numbered_df.groupBy(
        expr(f"(position - 1) div {rows_per_document}").alias("_id")
    ).agg(collect_list("row").alias("rows"))
    keys = grouped_df["rows"][key_column].cast("array<string>")
    column_maps = [
        map_from_arrays(keys, grouped_df["rows"][name]).alias(name)
        for name in value_columns
    ]
    document = to_json(struct("_id", *column_maps), {"ignoreNullFields": "false"})
    return grouped_df.select(document.alias("document"))


def from_column_documents(
    documents: DataFrame, json_column: str, key_column: str, schema: StructType
) -> DataFrame:
    """Parse documents into rows of ``schema``, matching values by row key. Other fields are ignored."""
    value_fields = [field for field in schema if field.name != key_column]
    document_schema = StructType(
        [StructField(f.name, MapType(StringType(), f.dataType)) for f in value_fields]
    )
    parsed_df = documents.select(inline(array(from_json(json_column, document_schema))))

    # Zipping maps matches their keys by hash; looking up each key would scan the map every time.
    rows_by_key = create_map().cast(MapType(StringType(), schema))
    for field in document_schema:
        column_map = coalesce(parsed_df[field.name], create_map().cast(field.dataType))
        rows_by_key = map_zip_with(
            rows_by_key, column_map, _make_field_setter(schema, key_column, field.name)
        )
    return parsed_df.select(inline(map_values(rows_by_key)))


def _make_field_setter(schema: StructType, key_column: str, field_name: str):
    def set_field(row_key, row, value):
        updates = {
            key_column: row_key.cast(schema[key_column].dataType),
            field_name: value,
        }
        return struct(
            *[updates.get(name, row[name]).alias(name) for name in schema.names]
        )

    return set_field

"""Ingest JSON exports with their structure and types preserved, and profile their field paths."""

import json
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskclock.operators.keys import union_all, union_with_label
from deskclock.session import run_together
from deskclock.sources.ingest import QUARANTINE_LAYER, RecordsByFile, table_names
from deskclock.sources.landing import JSON, Landing, malformed_records
from deskclock.storage.scratch import materialize
from deskclock.storage.warehouse import Warehouse

JSON_LAYER = "raw_json"


def ingest_json(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Write each JSON file as a table of ``record_id`` and ``record``, and return their union.

    ``record`` is a variant, so ``record:relay.tries[0]::int`` selects a value without parsing text.
    Malformed records are written to ``quarantine/malformed_json``.
    """
    if landing.folder is not None:
        warehouse.require_outside(JSON_LAYER, landing.folder)
    landing, body, record = landing.of_format(JSON), F.col("body"), F.col("record")
    is_object = F.isnotnull("fields")

    @F.pandas_udf("string")
    def deduplicate_keys(json_strings: pd.Series) -> pd.Series:
        return json_strings.map(
            lambda text: json.dumps(json.loads(text)), na_action="ignore"
        )

    # Variants reject duplicate keys. Only those records go to the UDF, which keeps the last value.
    repaired_record = F.try_parse_json(
        deduplicate_keys(F.when(is_object & record.isNull(), body))
    )
    typed_df = landing.parsed.withColumn(
        "record", F.when(is_object, F.try_parse_json(body))
    )
    fields = F.coalesce(record, repaired_record).alias("fields")
    records_by_file = RecordsByFile(
        typed_df.select("record_id", "file_path", body, fields)
    )
    with warehouse.building(QUARANTINE_LAYER) as quarantine:
        quarantine.write("malformed_json", malformed_records(records_by_file.all))

    def select_valid_records(df: DataFrame) -> DataFrame:
        return df.where(is_object).select("record_id", F.col("fields").alias("record"))

    paths = sorted(
        path for (path,) in landing.catalog.select("file_path").distinct().collect()
    )
    with warehouse.building(JSON_LAYER) as layer:
        tables = zip(
            table_names(paths),
            (select_valid_records(records_by_file[path]) for path in paths),
        )
        written_dfs = run_together(
            warehouse.spark, [partial(layer.write, *table) for table in tables]
        )
    return union_with_label(
        "file_path",
        dict(zip(paths, written_dfs))
        or {"": select_valid_records(records_by_file.all)},
    )


def profile_field_paths(records_df: DataFrame) -> DataFrame:
    """Compute value counts, record counts and min/max values per file, field path and type.

    Paths have the form ``$.relay.tries[]``. JSON nulls are treated as missing. Each nesting level
    takes one pass.
    """
    value = F.col("value")
    value_type = F.col("value_type")
    variant_type = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    is_number = ~variant_type.isin("object", "array", "string", "boolean")
    json_type = F.when(is_number, "number").otherwise(variant_type)
    path_suffix = F.coalesce(F.concat(F.lit("."), "key"), F.lit("[]"))
    level_dfs = []
    parents_df = records_df.withColumn("path", F.lit("$"))
    while not level_dfs or not parents_df.isEmpty():
        exploded_df = records_df.sparkSession.tvf.variant_explode(
            F.col("record").outer()
        )
        level_df = parents_df.lateralJoin(exploded_df).where(~F.is_variant_null(value))
        metadata_columns = F.concat("path", path_suffix).alias("path"), json_type.alias(
            "value_type"
        )
        level_dfs.append(
            materialize(
                level_df.select("file_path", "record_id", value, *metadata_columns)
            )
        )
        nested_df = level_dfs[-1].where(value_type.isin("object", "array"))
        parents_df = nested_df.withColumnRenamed("value", "record").drop("value_type")
    numeric_value = F.when(value_type == "number", value.try_cast("double"))
    string_value = F.when(value_type == "string", value.try_cast("string"))
    return (
        union_all(level_dfs)
        .groupBy("file_path", "path", "value_type")
        .agg(
            F.count("*").alias("value_count"),
            F.count_distinct("record_id").alias("record_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min(string_value).alias("min_text"),
            F.max(string_value).alias("max_text"),
        )
    )

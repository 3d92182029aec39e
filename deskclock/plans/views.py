"""SQL views over the warehouse tables, for ad-hoc queries and BI tools."""

from deskclock.plans.layers import LAYERS
from deskclock.sources.ingest import RAW_LAYER
from deskclock.storage.files import escape_glob, join
from deskclock.storage.warehouse import Warehouse

# Maps each layer to its database. Layers downstream of staging are analyst-facing and share one.
DATABASES = {layer.name: "analytics" for layer in LAYERS} | {
    "staging": "staging",
    RAW_LAYER: "raw",
}


def register_views(warehouse: Warehouse) -> list[str]:
    """Register a view for every table of each complete layer and return the view names.

    Views such as ``analytics.report_kpis`` are created or replaced in the session catalog, so with
    a metastore they persist across sessions. They always read the files of the latest build.
    """
    spark, views = warehouse.spark, []
    for layer_name in filter(warehouse.is_complete, DATABASES):
        layer = warehouse.layer(layer_name)
        database = DATABASES[layer_name]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in layer.table_names():
            path = escape_glob(join(layer.path, table)).replace("`", "``")
            views.append(f"{database}.{table}")
            spark.sql(
                f"CREATE OR REPLACE VIEW {views[-1]} AS SELECT * FROM parquet.`{path}`"
            )
    return views

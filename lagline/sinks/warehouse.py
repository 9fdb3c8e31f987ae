"""Layered warehouse whose tables are stored under one root and registered in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lagline.operators.execution import new_shared_path
from lagline.sinks.filesystem import Folder
from lagline.sinks.tables import OverwriteTable

RAW = "raw"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"


class Warehouse:
    """Storage for all job output: `<root>/<schema>/<table>`, landing directories and job state.

    The root defaults to a new directory under Spark's shared checkpoint directory. A catalog entry
    always points to the warehouse that most recently wrote or opened the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        default_schema: str = "default",
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_shared_path(spark, "warehouse")
        self.default_schema = default_schema

    def schema_of(self, layer: str | None) -> str:
        """Return the layer name as the schema name, or the default schema if there is no layer."""
        return layer.strip() if layer else self.default_schema

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def table(self, layer: str | None, name: str) -> OverwriteTable:
        """A table of the warehouse, which need not exist yet."""
        return OverwriteTable(self.spark, self.folder(self.schema_of(layer), name))

    def write(
        self, layer: str | None, name: str, df: DataFrame, mark: object = ""
    ) -> DataFrame:
        """Create or overwrite the table, register it in the catalog and return the stored rows."""
        table = self.table(layer, name)
        stored_df = table.replace(df, mark)
        self.attach(layer, name, stored_df.schema.toDDL(), table.location)
        return stored_df

    def attach(self, layer: str | None, name: str, schema_ddl: str, path: str) -> str:
        """Register Parquet data as a catalog table and return its qualified name.

        The table is external, so this never modifies data files.
        """
        spark = self.spark
        name = self._catalog_name(layer, name)
        location = self._location(path)
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} already exists and is not an external table")
            spark.sql(f"ALTER TABLE {name} SET {location}")
            if spark.table(name).schema == StructType.fromDDL(schema_ddl):
                return name
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet {location}")
        return name

    def note_source(self, name: str, path: str) -> None:
        """Remember where an input table lies, so that the warehouse alone leads to it later."""
        absolute_path = Folder(self.spark, path).absolute_path()
        Folder(self.spark, self.folder("sources")).write(name, absolute_path.encode())

    def noted_source(self, name: str) -> str | None:
        """Return the path last recorded for a table by `note_source`, if any."""
        sources_dir = Folder(self.spark, self.folder("sources"))
        return sources_dir.read(name).decode() if sources_dir.names(name) else None

    def create_view(self, layer: str | None, name: str, query: str) -> DataFrame:
        """Create or replace a non-materialized view and return it as a DataFrame."""
        catalog_name = self._catalog_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {catalog_name} AS {query}")
        return self.spark.table(catalog_name)

    def _catalog_name(self, layer: str | None, name: str) -> str:
        schema = self.schema_of(layer)
        if not self.spark.catalog.databaseExists(schema):
            location = self._location(self.folder(schema))
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` {location}")
        return f"`{schema}`.`{name}`"

    def _location(self, path: str) -> str:
        """Build an absolute LOCATION clause; relative paths resolve under the catalog directory."""
        absolute_path = Folder(self.spark, path).absolute_path()
        return (
            "LOCATION '" + absolute_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
        )

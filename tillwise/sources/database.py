"""The shop database: three Parquet tables in the session's catalog."""

import hashlib
import secrets
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.schema import SHOP_TABLES, Field, Table
from tillwise.session import run_concurrently, create_local_dataframe
from tillwise.sources.tables import Shop, file_name
from tillwise.workspace import (
    SUCCESS_MARKER_OPTIONS,
    exists,
    is_committed,
    list_folder,
    resolve_output_folder,
    create_marker_file,
    qualify_path,
)


class ShopDatabase:
    """Customers, products and orders under ``<folder>/database``, plus a quarantine folder.

    The tables are external and use the input folder layout, so a session without a metastore
    can recover their data and every report can run on them. If ``name`` is omitted, it is
    derived from the folder path.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.folder = qualify_path(spark, resolve_output_folder(spark, folder))
        self.name = (
            name or f"shop_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )

    def open(self) -> "ShopDatabase":
        """Create the database and any tables missing from the catalog."""
        self._create_database()
        for table in SHOP_TABLES:
            if not self.spark.catalog.tableExists(self._qualified(table)):
                self._create_table(table)
        return self

    def recreate(self) -> None:
        """Drop the tables, orders first, and recreate them empty."""
        self._create_database()
        for table in reversed(SHOP_TABLES):
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(?)", [self._qualified(table)]
            )
        for table in SHOP_TABLES:
            self._create_table(table)
            # Dropping an external table leaves its files, which the new table would pick up.
            self.replace(table, create_local_dataframe(self.spark, [], table.struct))

    def declaration(self, table: Table) -> Table:
        """Return the schema and constraints registered in the catalog for ``table``."""
        return Table(
            table.name, tuple(map(Field.from_catalog, self.read(table).schema))
        )

    def read(self, table: Table) -> DataFrame:
        """Read the current contents of ``table``."""
        # Appends write directly to the table location, so the cached file listing goes stale.
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.spark.table(self._qualified(table))

    def read_shop(self) -> Shop:
        """Return all three tables, each read lazily on first access."""
        return Shop(self.read)

    def generation(self, table: Table) -> int:
        """Return the generation number, which changes when ``table`` is replaced or reset.

        The marker is stored with the data files, so removing them also ends the generation.
        """
        registry_path = f"{self.folder}/journal/generations/{table.name}"
        generation = max(
            map(int, filter(str.isdigit, list_folder(self.spark, registry_path))),
            default=0,
        )
        if not exists(self.spark, self._generation_marker(table, generation)):
            generation += 1
            create_marker_file(self.spark, f"{registry_path}/{generation}")
            create_marker_file(self.spark, self._generation_marker(table, generation))
        return generation

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite ``table`` with ``rows``, starting a new generation."""
        rows.select(*table.columns).write.insertInto(
            self._qualified(table), overwrite=True
        )

    def rewrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite ``table`` but keep its generation. ``rows`` must include every existing key."""
        generation = self.generation(table)
        self.replace(table, rows)
        create_marker_file(self.spark, self._generation_marker(table, generation))

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to ``table`` by column name. Use ``insert_rows`` to validate first."""
        # Hadoop commits all finished tasks under an attempt id, including those left by a killed
        # job. A random attempt id prevents this write from committing their output.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)
        }
        writer = rows.select(*table.columns).to(table.struct).write
        writer.options(**SUCCESS_MARKER_OPTIONS, **attempt_options).parquet(
            self._location(table), mode="append"
        )

    def start_from(self, table: Table, rows: DataFrame) -> None:
        """Initialize ``table`` with ``rows``, unless an earlier run has populated it."""
        if (
            not is_committed(self.spark, self._location(table))
            or self.read(table).isEmpty()
        ):
            self.replace(table, rows)

    def fill_unloaded(self, source: Shop) -> None:
        """Load tables that have no committed write from ``source``. Reset tables stay empty."""

        def initialize_table(table: Table) -> None:
            if not is_committed(self.spark, self._location(table)):
                self.replace(table, source[table.name])

        run_concurrently(self.spark, initialize_table, SHOP_TABLES)

    def quarantine_folder(self, name: str) -> str:
        """Return the folder for the rejected rows of the load ``name``."""
        return f"{self.folder}/quarantine/{name}"

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Write the rejected ``rows`` of the load ``name``, overwriting those of its last run."""
        rows.write.parquet(self.quarantine_folder(name), mode="overwrite")

    def _create_database(self) -> None:
        location = f"{self.folder}/database"
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.name, "location": location},
        )
        actual_location = self.spark.catalog.getDatabase(self.name).locationUri
        if location not in (actual_location, unquote(actual_location)):
            raise ValueError(
                f"The database {self.name} already exists elsewhere, in {actual_location}."
            )

    def _create_table(self, table: Table) -> None:
        schema = StructType([field.to_catalog() for field in table.fields])
        self.spark.catalog.createTable(
            self._qualified(table),
            self._location(table),
            "parquet",
            schema,
            **SUCCESS_MARKER_OPTIONS,
        )

    def _generation_marker(self, table: Table, generation: int) -> str:
        return f"{self._location(table)}/_generation-{generation}"

    def _qualified(self, table: Table) -> str:
        return f"{self.name}.{table.name}"

    def _location(self, table: Table) -> str:
        return f"{self.folder}/database/{file_name(table)}"

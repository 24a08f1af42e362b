"""Read and write input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwise.schema import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, SHOP_TABLES, Table


class Shop(Mapping[str, DataFrame]):
    """The three shop DataFrames, accessible as properties or by table name: ``shop["orders"]``.

    Tables are loaded lazily, so a table that a job does not use need not exist.
    """

    def __init__(self, load_table: Callable[[Table], DataFrame]):
        self._open = cache(load_table)

    @classmethod
    def of(
        cls, customers_df: DataFrame, products_df: DataFrame, orders_df: DataFrame
    ) -> "Shop":
        """Create a shop from existing DataFrames."""
        return cls(
            {CUSTOMERS: customers_df, PRODUCTS: products_df, ORDERS: orders_df}.get
        )

    @property
    def customers(self) -> DataFrame:
        return self._open(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self._open(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self._open(ORDERS)

    def __getitem__(self, table_name: str) -> DataFrame:
        return self._open({table.name: table for table in SHOP_TABLES}[table_name])

    def __iter__(self) -> Iterator[str]:
        return (table.name for table in SHOP_TABLES)

    def __len__(self) -> int:
        return len(SHOP_TABLES)


def file_name(table: Table) -> str:
    """Return the file or folder name of ``table`` in the data directory."""
    return f"{ORDER_LINES.name if table.name == ORDERS.name else table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.struct).parquet(f"{data_dir}/{file_name(table)}")


def write_table(df: DataFrame, data_dir: str, table: Table) -> DataFrame:
    """Overwrite ``table`` in ``data_dir`` with ``df`` and return the stored copy."""
    df.select(*table.columns).write.parquet(
        f"{data_dir}/{file_name(table)}", mode="overwrite"
    )
    return read_table(df.sparkSession, data_dir, table)


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Lazily read the stored customers, products and order lines."""
    return Shop(lambda table: read_table(spark, data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # By default Spark silently skips files over a week older than the newest, such as backfills.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(table.struct).options(**options)
    # Use a glob so the source can also be a single file; a plain path must be a directory.
    return reader.parquet(f"{data_dir}/{{{file_name(table)}}}")

"""Shop table definitions: columns, types and constraints. Schemas are never inferred."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
MONEY = DecimalType(31, 2)

_CONSTRAINTS = ("max_length", "unique", "references")


@dataclass(frozen=True)
class Field:
    """A required column and its constraints.

    ``max_length`` is measured in code points. ``unique`` is case- and accent-insensitive.
    ``references`` names the parent table of a foreign key.
    """

    name: str
    data_type: DataType
    max_length: int | None = None
    unique: bool = False
    references: str | None = None

    def to_catalog(self) -> StructField:
        """Convert to a catalog ``StructField``, storing the constraints as column metadata."""
        constraints = {
            key: getattr(self, key) for key in _CONSTRAINTS if getattr(self, key)
        }
        return StructField(self.name, self.data_type, metadata=constraints)

    @classmethod
    def from_catalog(cls, column: StructField) -> "Field":
        """Rebuild a field from a ``StructField`` produced by :meth:`to_catalog`."""
        constraints = {
            key: column.metadata[key] for key in _CONSTRAINTS if key in column.metadata
        }
        return cls(column.name, column.dataType, **constraints)


@dataclass(frozen=True)
class Table:
    """A named table schema whose first field is the key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def max_lengths(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Mapping from each foreign key column to the name of its parent table."""
        return {
            field.name: field.references for field in self.fields if field.references
        }


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        Field("first_name", TEXT, max_length=50),
        Field("last_name", TEXT, max_length=50),
        Field("email", TEXT, max_length=100, unique=True),
        Field("country", TEXT, max_length=50),
        Field("signup_date", DATE),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID),
        Field("product_name", TEXT, max_length=100),
        Field("category", TEXT, max_length=50),
        Field("unit_price", PRICE),
    ),
)

# One row per line item. The lines of an order share an order_id; there is no header table.
ORDERS = Table(
    "orders",
    (
        Field("order_item_id", ID),
        Field("order_id", ID),
        Field("customer_id", ID, references="customers"),
        Field("product_id", ID, references="products"),
        Field("quantity", COUNT),
        Field("unit_price_at_order", PRICE),
        Field("order_date", DATE),
    ),
)

# Shop database tables in dependency order, parents first.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS)

# The orders table as it is named in an input folder.
ORDER_LINES = replace(ORDERS, name="order_lines")

# Unvalidated input feeds with at-least-once delivery: rows that share a key are duplicates.
ORDER_LINE_FEED = Table(
    "order_line_feed", (*ORDERS.fields, Field("sent_at", TIMESTAMP))
)
CUSTOMER_SIGNUPS = Table(
    "customer_signups", (Field("signup_id", ID), *CUSTOMERS.fields[1:])
)
PRODUCT_UPDATES = Table(
    "product_updates",
    (Field("update_id", ID), *PRODUCTS.fields, Field("changed_at", TIMESTAMP)),
)

# Export files, split into CSV records or SQL statements.
CSV_RECORDS = Table(
    "csv_records",
    (Field("record_no", ID), Field("file_name", TEXT), Field("record_text", TEXT)),
)
DUMP_STATEMENTS = Table(
    "dump_statements",
    (Field("statement_no", ID), Field("statement_text", TEXT)),
)

# Adjectives, nouns and price ranges used to generate staging product catalogs.
CATALOG_WORDS = Table(
    "catalog_words",
    (
        Field("category", TEXT),
        Field("kind", TEXT),
        Field("word", TEXT),
        Field("price_low", PRICE),
        Field("price_high", PRICE),
    ),
)

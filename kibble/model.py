"""Declarative description of the data: staging columns, warehouse tables and their keys.

Everything else (CSV validation, loads, integrity checks, table creation, typed
publishing) is derived from these definitions, so a column is described once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(10, 2)
RATING = DecimalType(3, 1)
BOOL = BooleanType()


@dataclass(frozen=True)
class Column:
    """A staging column: name, Spark type and, for text, the declared length (None = unlimited)."""

    name: str
    dtype: DataType
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, StringType)


# The 50 staging columns in file order, with their declared types and text lengths
# (characters): 20 for postal codes and date texts; 50 for pet type, phones, colour and size;
# 200 for e-mails, product, store and supplier names, store location, supplier contact and
# address; no limit for the description; 100 for every other text column.
STAGING_COLUMNS: tuple[Column, ...] = (
    Column("id", INT),
    Column("customer_first_name", TEXT, 100),
    Column("customer_last_name", TEXT, 100),
    Column("customer_age", INT),
    Column("customer_email", TEXT, 200),
    Column("customer_country", TEXT, 100),
    Column("customer_postal_code", TEXT, 20),
    Column("customer_pet_type", TEXT, 50),
    Column("customer_pet_name", TEXT, 100),
    Column("customer_pet_breed", TEXT, 100),
    Column("seller_first_name", TEXT, 100),
    Column("seller_last_name", TEXT, 100),
    Column("seller_email", TEXT, 200),
    Column("seller_country", TEXT, 100),
    Column("seller_postal_code", TEXT, 20),
    Column("product_name", TEXT, 200),
    Column("product_category", TEXT, 100),
    Column("product_price", MONEY),
    Column("product_quantity", INT),
    Column("sale_date", TEXT, 20),
    Column("sale_customer_id", INT),
    Column("sale_seller_id", INT),
    Column("sale_product_id", INT),
    Column("sale_quantity", INT),
    Column("sale_total_price", MONEY),
    Column("store_name", TEXT, 200),
    Column("store_location", TEXT, 200),
    Column("store_city", TEXT, 100),
    Column("store_state", TEXT, 100),
    Column("store_country", TEXT, 100),
    Column("store_phone", TEXT, 50),
    Column("store_email", TEXT, 200),
    Column("pet_category", TEXT, 100),
    Column("product_weight", MONEY),
    Column("product_color", TEXT, 50),
    Column("product_size", TEXT, 50),
    Column("product_brand", TEXT, 100),
    Column("product_material", TEXT, 100),
    Column("product_description", TEXT, None),
    Column("product_rating", RATING),
    Column("product_reviews", INT),
    Column("product_release_date", TEXT, 20),
    Column("product_expiry_date", TEXT, 20),
    Column("supplier_name", TEXT, 200),
    Column("supplier_contact", TEXT, 200),
    Column("supplier_email", TEXT, 200),
    Column("supplier_phone", TEXT, 50),
    Column("supplier_address", TEXT, 200),
    Column("supplier_city", TEXT, 100),
    Column("supplier_country", TEXT, 100),
)

STAGING_NAMES: tuple[str, ...] = tuple(c.name for c in STAGING_COLUMNS)
STAGING_SCHEMA = StructType([StructField(c.name, c.dtype, True) for c in STAGING_COLUMNS])
TEXT_COLUMNS: tuple[Column, ...] = tuple(c for c in STAGING_COLUMNS if c.is_text)


@dataclass(frozen=True)
class Table:
    """A warehouse table: ordered columns, primary key, declared unique keys and foreign keys."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    primary_key: str
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = ()  # (column, parent table)
    required: tuple[str, ...] = ()  # NOT NULL besides the primary key

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def schema(self) -> StructType:
        not_null = {self.primary_key, *self.required}
        return StructType([StructField(n, t, n not in not_null) for n, t in self.columns])


DIM_CUSTOMER_PET = Table(
    "dim_customer_pet",
    (("customer_pet_id", BIGINT), ("customer_pet_type", TEXT), ("customer_pet_name", TEXT),
     ("customer_pet_breed", TEXT)),
    "customer_pet_id",
    unique_keys=(("customer_pet_type", "customer_pet_name", "customer_pet_breed"),),
)
DIM_CUSTOMER = Table(
    "dim_customer",
    (("sale_customer_id", BIGINT), ("customer_first_name", TEXT), ("customer_last_name", TEXT),
     ("customer_age", INT), ("customer_email", TEXT), ("customer_country", TEXT),
     ("customer_postal_code", TEXT), ("customer_pet_id", BIGINT), ("pet_category", TEXT)),
    "sale_customer_id",
    unique_keys=(("customer_first_name", "customer_last_name", "customer_email"),),
    foreign_keys=(("customer_pet_id", "dim_customer_pet"),),
)
DIM_SELLER = Table(
    "dim_seller",
    (("sale_seller_id", BIGINT), ("seller_first_name", TEXT), ("seller_last_name", TEXT),
     ("seller_email", TEXT), ("seller_country", TEXT), ("seller_postal_code", TEXT)),
    "sale_seller_id",
    unique_keys=(("seller_first_name", "seller_last_name", "seller_email"),),
)
DIM_SUPPLIER = Table(
    "dim_supplier",
    (("product_supplier_id", BIGINT), ("supplier_name", TEXT), ("supplier_contact", TEXT),
     ("supplier_email", TEXT), ("supplier_phone", TEXT), ("supplier_address", TEXT),
     ("supplier_city", TEXT), ("supplier_country", TEXT)),
    "product_supplier_id",
    unique_keys=(("supplier_name", "supplier_email"),),
)
DIM_PRODUCT = Table(
    "dim_product",
    (("sale_product_id", BIGINT), ("product_supplier_id", BIGINT), ("product_name", TEXT),
     ("product_category", TEXT), ("product_price", MONEY), ("product_quantity", INT),
     ("product_weight", MONEY), ("product_color", TEXT), ("product_size", TEXT),
     ("product_brand", TEXT), ("product_material", TEXT), ("product_description", TEXT),
     ("product_rating", RATING), ("product_reviews", INT), ("product_release_date", TEXT),
     ("product_expiry_date", TEXT)),
    "sale_product_id",
    unique_keys=(("product_name", "product_price", "product_brand", "product_color", "product_size",
                  "product_material", "product_supplier_id"),),
    foreign_keys=(("product_supplier_id", "dim_supplier"),),
)
DIM_STORE = Table(
    "dim_store",
    (("sale_store_id", BIGINT), ("store_name", TEXT), ("store_location", TEXT), ("store_city", TEXT),
     ("store_state", TEXT), ("store_country", TEXT), ("store_phone", TEXT), ("store_email", TEXT)),
    "sale_store_id",
    unique_keys=(("store_email",),),
)
FACT_SALES = Table(
    "fact_sales",
    (("id", BIGINT), ("sale_product_id", BIGINT), ("sale_seller_id", BIGINT),
     ("sale_customer_id", BIGINT), ("sale_store_id", BIGINT), ("sale_quantity", INT),
     ("sale_total_price", MONEY), ("sale_date", DATE)),
    "id",
    foreign_keys=(("sale_product_id", "dim_product"), ("sale_seller_id", "dim_seller"),
                  ("sale_customer_id", "dim_customer"), ("sale_store_id", "dim_store")),
    required=("sale_product_id", "sale_seller_id", "sale_customer_id", "sale_store_id"),
)

# Parents come before children: this is also the load and write order.
WAREHOUSE_TABLES: tuple[Table, ...] = (
    DIM_CUSTOMER_PET, DIM_CUSTOMER, DIM_SELLER, DIM_SUPPLIER, DIM_PRODUCT, DIM_STORE, FACT_SALES,
)
TABLES_BY_NAME: dict[str, Table] = {t.name: t for t in WAREHOUSE_TABLES}
DIMENSION_NAMES: tuple[str, ...] = tuple(t.name for t in WAREHOUSE_TABLES[:-1])

# The six-part product identity used by the product dimension and by sale lookups.
PRODUCT_KEY = ("product_name", "product_price", "product_color", "product_size", "product_brand",
               "product_material")
PET_KEY = ("customer_pet_type", "customer_pet_name", "customer_pet_breed")
SUPPLIER_COLUMNS = ("supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
                    "supplier_address", "supplier_city", "supplier_country")
SALE_VALUES = ("sale_product_id", "sale_seller_id", "sale_customer_id", "sale_store_id",
               "sale_quantity", "sale_total_price", "sale_date")

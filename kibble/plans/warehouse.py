"""Staging to warehouse: six dimensions and the sales fact.

Each dimension keeps one member per identity, chosen by a stated survivor order, and gives
it a surrogate key; the fact resolves four dimension keys per sale by plain equality (a NULL
part matches nothing), sets unresolved sales aside and keeps one row per distinct sale.

The same functions serve a first load and an incremental one: members are "new" when their
identity (NULL equal to NULL) is absent from the existing table, new members get keys after
the existing maximum, and existing rows never change. A first load is an incremental load
into empty tables, so loads repeat and resume safely.

Staging may hold several batches at once, told apart by a column ``batch``. Then the members, the
survivors and the keys are those that loading one batch after the other, in the order of that
column, would give: a member is taken from its earliest batch, and keys follow the batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.functions.dates import parse_sale_date
from kibble.model import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_PET,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    PET_KEY,
    PRODUCT_KEY,
    SALE_VALUES,
    SUPPLIER_COLUMNS,
)
from kibble.operators.keys import assign_dense_keys
from kibble.operators.survivor import keep_first

FACT_KEY_BUCKETS = 1 << 16
BATCH = "batch"

# Survivor orders: the first row in this order (ascending, NULLs first) gives the attributes.
CUSTOMER_ORDER = ("customer_age", "customer_first_name", "customer_last_name", "customer_country",
                  "customer_postal_code", "pet_category", "customer_pet_type", "customer_pet_name",
                  "customer_pet_breed")
SELLER_ORDER = ("seller_last_name", "seller_first_name", "seller_country", "seller_postal_code")
PRODUCT_ORDER = ("supplier_name", "supplier_email", "product_category", "product_quantity",
                 "product_weight", "product_description", "product_rating", "product_reviews",
                 "product_release_date", "product_expiry_date")
STORE_ORDER = ("store_name", "store_location", "store_city", "store_state", "store_country",
               "store_phone")

# The columns a sale needs to find its four dimension members.
SALE_LOOKUP_COLUMNS = (*PRODUCT_KEY, "seller_email", "customer_email", "store_name", "store_email")


# ---------------------------------------------------------------------------------------------
# Members per dimension (without keys)
# ---------------------------------------------------------------------------------------------

def _batch(rows: DataFrame) -> list[str]:
    return [BATCH] if BATCH in rows.columns else []


def _survivors(rows: DataFrame, identity, order) -> DataFrame:
    """One row per identity: of its earliest batch, the first in ``order``."""
    batch = _batch(rows)
    return keep_first(rows.select(*identity, *order, *batch), identity, [*batch, *order])


def _distinct(rows: DataFrame, identity) -> DataFrame:
    """Distinct identities, with the earliest batch of each."""
    return _survivors(rows, identity, ()) if _batch(rows) else rows.select(*identity).distinct()


def pet_members(staging: DataFrame) -> DataFrame:
    """Distinct (type, name, breed) among rows with a pet type; NULL name or breed equal."""
    return _distinct(staging.where(F.col("customer_pet_type").isNotNull()), PET_KEY)


def customer_members(staging: DataFrame) -> DataFrame:
    """One row per non-NULL customer e-mail: the youngest (NULL age first), then by attributes."""
    return _survivors(staging.where(F.col("customer_email").isNotNull()), ["customer_email"], CUSTOMER_ORDER)


def seller_members(staging: DataFrame) -> DataFrame:
    """One row per non-NULL seller e-mail: the alphabetically first last name, then attributes."""
    return _survivors(staging.where(F.col("seller_email").isNotNull()), ["seller_email"], SELLER_ORDER)


def supplier_members(staging: DataFrame) -> DataFrame:
    """Every distinct seven-column supplier description with a name (NULL equal to NULL)."""
    return _distinct(staging.where(F.col("supplier_name").isNotNull()), SUPPLIER_COLUMNS)


def product_members(staging: DataFrame) -> DataFrame:
    """One row per six-part product key among rows with a name; the survivor's supplier
    name and e-mail are kept for the supplier lookup."""
    return _survivors(staging.where(F.col("product_name").isNotNull()), PRODUCT_KEY, PRODUCT_ORDER)


def store_members(staging: DataFrame) -> DataFrame:
    """One row per store e-mail (all NULL e-mails one store) among rows with a store name;
    the alphabetically first name wins, then the other attributes."""
    return _survivors(staging.where(F.col("store_name").isNotNull()), ["store_email"], STORE_ORDER)


# ---------------------------------------------------------------------------------------------
# Keys, lookups and appending members
# ---------------------------------------------------------------------------------------------

def _null_safe(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def new_members(members: DataFrame, existing: DataFrame | None, identity) -> DataFrame:
    """Members whose identity (NULL equal to NULL) is absent from ``existing``."""
    if existing is None:
        return members
    ident = existing.select(*identity)
    return members.join(ident, _null_safe(members, ident, identity), "left_anti")


def next_key_offset(existing: DataFrame | None, key: str) -> Column | int:
    """The largest existing key as a scalar subquery (0 for none); new keys continue after it."""
    if existing is None:
        return 0
    return F.coalesce(existing.select(F.max(key)).scalar(), F.lit(0))


def lookup(dim: DataFrame, identity, key: str, prefix: str = "") -> DataFrame:
    """Identity to key for plain-equality lookups: rows with a NULL part can never match and
    are dropped; if several rows share an identity the smallest key answers."""
    rows = dim
    for c in identity:
        rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*identity).agg(F.min(key).alias(prefix + key))


def build_pets(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New pet rows with keys."""
    fresh = new_members(pet_members(staging), existing, PET_KEY)
    keyed = assign_dense_keys(fresh, PET_KEY, "customer_pet_id", next_key_offset(existing, "customer_pet_id"), groups=_batch(fresh))
    return keyed.select(*DIM_CUSTOMER_PET.column_names)


def build_customers(staging: DataFrame, pets: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New customer rows with keys, each linked to the key of its survivor's pet triple
    (NULL when any part of the triple is NULL or has no pet row)."""
    fresh = new_members(customer_members(staging), existing, ["customer_email"])
    pet_keys = lookup(pets, PET_KEY, "customer_pet_id")
    linked = fresh.join(pet_keys, list(PET_KEY), "left")
    keyed = assign_dense_keys(linked, ["customer_email"], "sale_customer_id",
                              next_key_offset(existing, "sale_customer_id"), groups=_batch(fresh))
    return keyed.select(*DIM_CUSTOMER.column_names)


def build_sellers(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New seller rows with keys."""
    fresh = new_members(seller_members(staging), existing, ["seller_email"])
    keyed = assign_dense_keys(fresh, ["seller_email"], "sale_seller_id",
                              next_key_offset(existing, "sale_seller_id"), groups=_batch(fresh))
    return keyed.select(*DIM_SELLER.column_names)


def build_suppliers(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New supplier rows with keys. Descriptions that share a name and e-mail but differ
    elsewhere each get a row; supplier_unique_violations reports them."""
    fresh = new_members(supplier_members(staging), existing, SUPPLIER_COLUMNS)
    keyed = assign_dense_keys(fresh, SUPPLIER_COLUMNS, "product_supplier_id",
                              next_key_offset(existing, "product_supplier_id"), groups=_batch(fresh))
    return keyed.select(*DIM_SUPPLIER.column_names)


def build_products(staging: DataFrame, suppliers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New product rows with keys, linked to the smallest supplier key with the survivor's
    supplier name and e-mail (NULL when either is NULL or nothing matches)."""
    fresh = new_members(product_members(staging), existing, PRODUCT_KEY)
    supplier_keys = lookup(suppliers, ["supplier_name", "supplier_email"], "product_supplier_id")
    linked = fresh.join(supplier_keys, ["supplier_name", "supplier_email"], "left")
    keyed = assign_dense_keys(linked, PRODUCT_KEY, "sale_product_id",
                              next_key_offset(existing, "sale_product_id"), groups=_batch(fresh))
    return keyed.select(*DIM_PRODUCT.column_names)


def build_stores(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New store rows with keys."""
    fresh = new_members(store_members(staging), existing, ["store_email"])
    keyed = assign_dense_keys(fresh, ["store_email"], "sale_store_id",
                              next_key_offset(existing, "sale_store_id"), groups=_batch(fresh))
    return keyed.select(*DIM_STORE.column_names)


# ---------------------------------------------------------------------------------------------
# Sales
# ---------------------------------------------------------------------------------------------

def dated_sales(staging: DataFrame) -> DataFrame:
    """Staging rows with a sale date text, the date parsed (NULL when it does not parse)."""
    return staging.where(F.col("sale_date").isNotNull()).select(
        *SALE_LOOKUP_COLUMNS, "sale_quantity", "sale_total_price",
        parse_sale_date("sale_date").alias("sale_date"), *_batch(staging),
    )


def resolve_sales(staging: DataFrame, products: DataFrame, sellers: DataFrame, customers: DataFrame,
                  stores: DataFrame) -> DataFrame:
    """Dated staging sales with their four dimension keys and a flag per failed lookup.

    Lookups are left joins on plain equality. The lookup tables are one row per identity,
    so a sale never multiplies; small ones (stores, sellers) are broadcast by adaptive
    execution once their size is measured, large ones (customers, products) are joined by
    shuffle with skew splitting of hot keys left to adaptive execution.
    """
    sales = dated_sales(staging)
    sales = sales.join(lookup(products, PRODUCT_KEY, "sale_product_id"), list(PRODUCT_KEY), "left")
    sales = sales.join(lookup(sellers, ["seller_email"], "sale_seller_id"), ["seller_email"], "left")
    sales = sales.join(lookup(customers, ["customer_email"], "sale_customer_id"), ["customer_email"], "left")
    sales = sales.join(lookup(stores, ["store_name", "store_email"], "sale_store_id"),
                       ["store_name", "store_email"], "left")
    return sales.select(
        *SALE_LOOKUP_COLUMNS, *SALE_VALUES,
        F.col("sale_product_id").isNull().alias("no_product"),
        F.col("sale_seller_id").isNull().alias("no_seller"),
        F.col("sale_customer_id").isNull().alias("no_customer"),
        F.col("sale_store_id").isNull().alias("no_store"), *_batch(sales),
    )


def unresolved(resolved: DataFrame) -> Column:
    return F.col("no_product") | F.col("no_seller") | F.col("no_customer") | F.col("no_store")


def sales_with_failed_lookups(staging: DataFrame) -> DataFrame:
    """Dated staging sales and, as in ``resolve_sales``, which of their lookups fail in a first load of ``staging``.

    A sale's own row makes its product, seller and customer a member, so those lookups fail exactly
    when a part of the identity is NULL. A store e-mail keeps only its first store name, so sales under its
    other names fail too. Nothing but those names has to be looked up.
    """
    named = staging.where(F.col("store_name").isNotNull() & F.col("store_email").isNotNull())
    kept = named.groupBy("store_email").agg(F.min("store_name").alias("_kept_name"))
    no_product = F.lit(False)
    for c in PRODUCT_KEY:
        no_product = no_product | F.col(c).isNull()
    return dated_sales(staging).join(kept, "store_email", "left").select(
        *SALE_LOOKUP_COLUMNS, "sale_quantity", "sale_total_price", "sale_date",
        no_product.alias("no_product"),
        F.col("seller_email").isNull().alias("no_seller"),
        F.col("customer_email").isNull().alias("no_customer"),
        F.coalesce(F.col("store_name") != F.col("_kept_name"), F.lit(True)).alias("no_store"),
    )


def distinct_sales(resolved: DataFrame) -> DataFrame:
    """Resolved sales, one row per distinct seven sale values (NULL equal to NULL)."""
    return _distinct(resolved.where(~unresolved(resolved)), SALE_VALUES)


def sales_of_same_days(existing: DataFrame, resolved: DataFrame) -> DataFrame:
    """Existing sales that could equal a resolved one: undated, or within its range of sale dates.

    The range is read first and becomes a plain filter, so that the Parquet scan skips the files and
    row groups of other days. A small batch is then compared with its own days, not with the whole fact."""
    first, last = resolved.agg(F.min("sale_date"), F.max("sale_date")).first()
    day = F.col("sale_date")
    return existing.where(day.isNull() if first is None else day.isNull() | day.between(first, last))


def build_fact(resolved: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New fact rows with ids: distinct resolved sales whose seven values match no existing row."""
    known = None if existing is None else sales_of_same_days(existing, resolved)
    fresh = new_members(distinct_sales(resolved), known, SALE_VALUES)
    keyed = assign_dense_keys(fresh, SALE_VALUES, "id", next_key_offset(existing, "id"),
                              buckets=FACT_KEY_BUCKETS, groups=_batch(fresh))
    return keyed.select(*FACT_SALES.column_names)

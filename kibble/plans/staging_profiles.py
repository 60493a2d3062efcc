"""Staging profiles: how sale dates parse, NULLs and repeats per column, declared lengths, and
the conflicts that decide which row survives in each dimension.

All of them read the typed 50-column staging table. Wide profiles make one pass over the
data with one aggregate per column (partial aggregation on every input partition), then turn
the single result row into one row per column; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.functions.dates import parse_sale_date, parse_sale_date_two_digit_day
from kibble.model import PET_KEY, PRODUCT_KEY, STAGING_COLUMNS, STAGING_NAMES, SUPPLIER_COLUMNS
from kibble.sources.tables import read_staging


def sale_date_parsing(staging: DataFrame) -> DataFrame:
    """One row per distinct sale date text (NULL one row): how often it occurs and its date
    under the default rule (one- or two-digit day) and under the two-digit-day rule."""
    texts = staging.groupBy(F.col("sale_date").alias("sale_date_text")).agg(F.count(F.lit(1)).alias("row_count"))
    return texts.select("sale_date_text", parse_sale_date("sale_date_text").alias("parsed_date"),
                        parse_sale_date_two_digit_day("sale_date_text").alias("reference_date"), "row_count")


SALE_DATE_PARSING_SQL = r"""
SELECT sale_date AS sale_date_text,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS parsed_date,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS reference_date,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM mock_data GROUP BY sale_date
"""


def staging_null_profile(staging: DataFrame) -> DataFrame:
    """One row per staging column: NULL rows, empty-string rows (text only) and distinct
    non-NULL values.

    Values are unpivoted to (column, value) pairs and reduced to distinct pairs with a
    partial aggregate first, so a column with few values (or mostly NULLs) costs a handful
    of rows per input partition in the shuffle, never one row per staging row.
    """
    text = {c.name for c in STAGING_COLUMNS if c.is_text}
    pairs = F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value"),
                 F.lit(n in text).alias("is_text"))
        for n in STAGING_NAMES
    ]))
    per_value = staging.select(pairs).groupBy("column_name", "value", "is_text") \
        .agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n"))), F.lit(0))
        .cast("bigint").alias("empty_rows"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )
    return out


def staging_null_profile_sql() -> str:
    text = {c.name for c in STAGING_COLUMNS if c.is_text}
    parts = []
    for n in STAGING_NAMES:
        empty = f"COUNT(*) FILTER (WHERE {n} = '')" if n in text else "0"
        parts.append(f"SELECT '{n}' AS column_name, CAST(COUNT(*) - COUNT({n}) AS BIGINT) AS null_rows, "
                     f"CAST({empty} AS BIGINT) AS empty_rows, CAST(COUNT(DISTINCT {n}) AS BIGINT) AS distinct_values "
                     f"FROM mock_data")
    return "\nUNION ALL\n".join(parts)


STAGING_NULL_PROFILE_SQL = staging_null_profile_sql()


def repeated_staging_rows(staging: DataFrame) -> DataFrame:
    """Each distinct staging row (all 50 columns, NULL equal to NULL) occurring twice or more,
    with its number of copies."""
    return staging.groupBy(*STAGING_NAMES).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


REPEATED_STAGING_ROWS_SQL = f"""
SELECT {", ".join(STAGING_NAMES)}, CAST(COUNT(*) AS BIGINT) AS copies
FROM mock_data GROUP BY ALL HAVING COUNT(*) > 1
"""


def staging_length_violations(staging: DataFrame) -> DataFrame:
    """Per text column with a declared length: rows longer than it (in characters) and the
    longest value; columns without violations are absent. One pass, one aggregate row."""
    limited = [c for c in STAGING_COLUMNS if c.is_text and c.max_length is not None]
    aggs = []
    for c in limited:
        aggs.append(F.count_if(F.length(c.name) > c.max_length).alias(f"{c.name}__over"))
        aggs.append(F.max(F.length(c.name)).alias(f"{c.name}__max"))
    wide = staging.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.lit(c.max_length).cast("int").alias("declared_length"),
                 F.col(f"{c.name}__over").cast("bigint").alias("violating_rows"),
                 F.col(f"{c.name}__max").cast("int").alias("max_length"))
        for c in limited
    ]))
    return wide.select(rows).where(F.col("violating_rows") > 0)


def staging_length_violations_sql() -> str:
    parts = [f"SELECT '{c.name}' AS column_name, {c.max_length} AS declared_length, "
             f"CAST(COUNT(*) FILTER (WHERE length({c.name}) > {c.max_length}) AS BIGINT) AS violating_rows, "
             f"CAST(MAX(length({c.name})) AS INTEGER) AS max_length FROM mock_data"
             for c in STAGING_COLUMNS if c.is_text and c.max_length is not None]
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE violating_rows > 0"


STAGING_LENGTH_VIOLATIONS_SQL = staging_length_violations_sql()


def supplier_unique_violations(staging: DataFrame) -> DataFrame:
    """(name, e-mail) pairs, both non-NULL, that have two or more distinct seven-column
    supplier descriptions in staging."""
    described = staging.where(F.col("supplier_name").isNotNull()).select(*SUPPLIER_COLUMNS).distinct()
    return described.where(F.col("supplier_email").isNotNull()).groupBy("supplier_name", "supplier_email") \
        .agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") > 1)


SUPPLIER_UNIQUE_VIOLATIONS_SQL = f"""
SELECT supplier_name, supplier_email, CAST(COUNT(*) AS BIGINT) AS variants
FROM (SELECT DISTINCT {", ".join(SUPPLIER_COLUMNS)} FROM mock_data WHERE supplier_name IS NOT NULL)
WHERE supplier_email IS NOT NULL
GROUP BY supplier_name, supplier_email HAVING COUNT(*) > 1
"""


def customer_attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Customer e-mails whose rows disagree on name, country, postal code or pet triple.

    Staging repeats a customer's attributes on every sale, so rows are first reduced to
    distinct attribute combinations per e-mail with their row counts (a partial aggregate);
    the distinct counts then run over that much smaller set.
    """
    attrs = ["customer_first_name", "customer_last_name", "customer_country", "customer_postal_code", *PET_KEY]
    combos = staging.where(F.col("customer_email").isNotNull()).groupBy("customer_email", *attrs) \
        .agg(F.count(F.lit(1)).alias("n"))
    per_email = combos.groupBy("customer_email").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_distinct(F.struct("customer_country")).alias("countries"),
        F.count_distinct(F.struct("customer_first_name", "customer_last_name")).alias("names"),
        F.count_distinct(F.struct(*PET_KEY)).alias("pets"),
        F.count_distinct(F.struct("customer_postal_code")).alias("_postal"),
    )
    conflict = (F.col("countries") > 1) | (F.col("names") > 1) | (F.col("pets") > 1) | (F.col("_postal") > 1)
    return per_email.where(conflict).select("customer_email", "rows", "countries", "names", "pets")


CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT customer_email, rows, countries, names, pets FROM (
  SELECT customer_email, CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(COUNT(DISTINCT row(customer_country)) AS BIGINT) AS countries,
         CAST(COUNT(DISTINCT row(customer_first_name, customer_last_name)) AS BIGINT) AS names,
         CAST(COUNT(DISTINCT row(customer_pet_type, customer_pet_name, customer_pet_breed)) AS BIGINT) AS pets,
         COUNT(DISTINCT row(customer_postal_code)) AS postal
  FROM mock_data WHERE customer_email IS NOT NULL GROUP BY customer_email)
WHERE countries > 1 OR names > 1 OR pets > 1 OR postal > 1
"""


def store_name_conflicts(staging: DataFrame) -> DataFrame:
    """Store e-mails (NULL one group) paired with two or more store names among rows with a
    name: the name that survives (smallest), how many names, and rows under losing names.

    Rows are reduced to (e-mail, name) counts first, so the flagship store's many rows are
    summed map-side rather than shuffled one by one.
    """
    per_name = staging.where(F.col("store_name").isNotNull()).groupBy("store_email", "store_name") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_email = per_name.groupBy("store_email").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum("n").alias("_rows"),
        F.min(F.struct("store_name", "n")).alias("_kept"),
    )
    return per_email.where(F.col("names") > 1).select(
        "store_email", F.col("_kept.store_name").alias("kept_name"), F.col("names").cast("bigint"),
        (F.col("_rows") - F.col("_kept.n")).cast("bigint").alias("losing_rows"))


STORE_NAME_CONFLICTS_SQL = """
SELECT store_email, MIN(store_name) AS kept_name, CAST(COUNT(DISTINCT store_name) AS BIGINT) AS names,
       CAST(COUNT(*) FILTER (WHERE store_name <> (SELECT MIN(m2.store_name) FROM mock_data m2
                                                  WHERE m2.store_name IS NOT NULL
                                                    AND m2.store_email IS NOT DISTINCT FROM m.store_email))
            AS BIGINT) AS losing_rows
FROM mock_data m WHERE store_name IS NOT NULL
GROUP BY store_email HAVING COUNT(DISTINCT store_name) > 1
"""


def product_key_collisions(staging: DataFrame) -> DataFrame:
    """Six-part product keys (NULL equal to NULL) whose rows name more than one supplier
    (name, e-mail) or more than one category, NULL counting as a value."""
    combos = staging.where(F.col("product_name").isNotNull()) \
        .groupBy(*PRODUCT_KEY, "supplier_name", "supplier_email", "product_category") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_key = combos.groupBy(*PRODUCT_KEY).agg(
        F.count_distinct(F.struct("supplier_name", "supplier_email")).alias("suppliers"),
        F.count_distinct(F.struct("product_category")).alias("categories"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return per_key.where((F.col("suppliers") > 1) | (F.col("categories") > 1))


PRODUCT_KEY_COLLISIONS_SQL = f"""
SELECT {", ".join(PRODUCT_KEY)},
       CAST(COUNT(DISTINCT row(supplier_name, supplier_email)) AS BIGINT) AS suppliers,
       CAST(COUNT(DISTINCT row(product_category)) AS BIGINT) AS categories,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM mock_data WHERE product_name IS NOT NULL
GROUP BY {", ".join(PRODUCT_KEY)}
HAVING COUNT(DISTINCT row(supplier_name, supplier_email)) > 1 OR COUNT(DISTINCT row(product_category)) > 1
"""


def sale_date_parsing_job(spark: SparkSession, base: str) -> DataFrame:
    return sale_date_parsing(read_staging(spark, base))


def staging_null_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return staging_null_profile(read_staging(spark, base))


def repeated_staging_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return repeated_staging_rows(read_staging(spark, base))


def staging_length_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return staging_length_violations(read_staging(spark, base))


def supplier_unique_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return supplier_unique_violations(read_staging(spark, base))


def customer_attribute_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_attribute_conflicts(read_staging(spark, base))


def store_name_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return store_name_conflicts(read_staging(spark, base))


def product_key_collisions_job(spark: SparkSession, base: str) -> DataFrame:
    return product_key_collisions(read_staging(spark, base))

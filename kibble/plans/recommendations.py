"""Products to recommend to each customer, judged by what customers with similar purchases own."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.ranking import top_k_per_group
from kibble.plans.baskets import pairs_in_baskets
from kibble.sources.tables import Warehouse, work_dir, write_table

CUSTOMER = "sale_customer_id"
PER_CUSTOMER = 5
#: Customers scored in one place, on average.
CUSTOMERS_TOGETHER = 8192
#: The most cells of one matrix while customers are scored (32 MB).
CELLS = 1 << 22


def stored_names(w: Warehouse) -> DataFrame:
    """Every product name with a number, ``name``. Numbers sort as the names do, in code point order.

    They depend on how Spark cuts the sorted names, so they are written once and read back.
    """
    spark = w.dim_product.sparkSession
    names = w.dim_product.where("product_name is not null").select("product_name").distinct().orderBy("product_name")
    path = work_dir(spark, "product-names")
    write_table(names.withColumn("name", F.monotonically_increasing_id()), path)
    return spark.read.parquet(path)


def owned_names(w: Warehouse, names: DataFrame) -> DataFrame:
    """The distinct names, as numbers, that each customer bought, dated or not. Written once, as several steps read them."""
    spark = w.fact_sales.sparkSession
    products = w.dim_product.join(names, "product_name").select("sale_product_id", "name")
    path = work_dir(spark, "owned-names")
    write_table(w.fact_sales.select(CUSTOMER, "sale_product_id").join(products, "sale_product_id").select(CUSTOMER, "name").distinct(), path)
    return spark.read.parquet(path)


def name_likeness(owned: DataFrame) -> DataFrame:
    """How alike two names are by their owners: ``owned_name``, ``name`` and ``likeness``, each pair in both directions.

    Likeness is the cosine of the two sets of owners, in whole millionths. Pairs without a common owner are left out.
    """
    owners = owned.groupBy("name").agg(F.count("*").alias("n"))
    pairs = pairs_in_baskets(owned.withColumnRenamed("name", "product_name"), basket=[CUSTOMER])
    common = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("common"))
    pairs = common.join(owners.toDF("product_a", "owners_a"), "product_a").join(owners.toDF("product_b", "owners_b"), "product_b")
    cosine = F.col("common") * 1_000_000 / F.sqrt(F.col("owners_a").cast("double") * F.col("owners_b"))
    ends = [F.struct(F.col(a).alias("owned_name"), F.col(b).alias("name"), F.round(cosine).cast("long").alias("likeness"))
            for a, b in (("product_a", "product_b"), ("product_b", "product_a"))]
    return pairs.select(F.inline(F.array(*ends)))


def _cells(row: np.ndarray, name: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the names in a matrix whose ``columns`` are sorted names; names without a column are left out."""
    at = np.minimum(np.searchsorted(columns, name), len(columns) - 1)
    found = columns[at] == name
    return row[found], at[found]


def best_names(owned: pa.Table, alike: pa.Table, per_customer: int, cells: int = CELLS) -> pa.Table:
    """The best of the names in ``alike`` for each customer in ``owned``: customer, ``name`` and ``score``.

    Scores are whole numbers far below 2^53, so adding them up as doubles is exact.
    """
    lists = alike["names"].combine_chunks()
    names, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    rows, row = np.unique(alike["owned_name"].to_numpy(), return_inverse=True)
    likeness = np.zeros((len(rows), len(names)))
    likeness[row[lists.value_parent_indices().to_numpy()], column] = alike["likeness"].combine_chunks().flatten().to_numpy()

    customers = owned[CUSTOMER].combine_chunks().dictionary_encode(null_encoding="encode")
    customer, name = customers.indices.to_numpy(), owned["name"].to_numpy()
    together = max(1, cells // max(1, len(rows), len(names)))
    found = [(np.empty(0, np.int64),) * 3]
    for first in range(0, len(customers.dictionary) if len(names) else 0, together):
        here = (customer >= first) & (customer < first + together)
        who, what = customer[here] - first, name[here]
        n = min(together, len(customers.dictionary) - first)
        owns = np.zeros((n, len(rows)))
        owns[_cells(who, what, rows)] = 1
        scores = owns @ likeness
        scores[_cells(who, what, names)] = 0  # never recommend what a customer owns
        for _ in range(per_customer):
            best = scores.argmax(axis=1)  # of equal scores the first, which is the smaller name
            score = scores[np.arange(n), best]
            good = np.flatnonzero(score > 0)
            found.append((good + first, names[best[good]], score[good].astype(np.int64)))
            scores[good, best[good]] = 0
    who, what, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({CUSTOMER: customers.dictionary.take(pa.array(who)), "name": what, "score": score})


def best_in_blocks(owned: DataFrame, likeness: DataFrame, n_names: int, per_customer: int, customers_together: int = CUSTOMERS_TOGETHER,
                   cells: int = CELLS) -> DataFrame:
    """For every customer the best names of each block of names: at most ``per_customer`` rows a block.

    Customers and names are dealt to blocks, and every two blocks meet in one place. Only the best scores leave it:
    all scores together are as many as customers times names.
    """
    customer_blocks = ceil(owned.agg(F.approx_count_distinct(CUSTOMER)).first()[0] / customers_together) or 1
    name_blocks = ceil(n_names * n_names / cells) or 1
    everywhere = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (customer_blocks, name_blocks)]
    owned = owned.select(CUSTOMER, "name", F.pmod(F.xxhash64(CUSTOMER), F.lit(customer_blocks)).cast("int").alias("customers"),
                         everywhere[1].alias("block"))
    rows = likeness.groupBy("owned_name", F.pmod(F.xxhash64("name"), F.lit(name_blocks)).cast("int").alias("block")) \
        .agg(F.collect_list(F.struct("name", "likeness")).alias("alike"))
    rows = rows.select("owned_name", F.col("alike.name").alias("names"), F.col("alike.likeness").alias("likeness"), "block",
                       everywhere[0].alias("customers"))
    cell = ["customers", "block"]
    return owned.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(
        lambda left, right: best_names(left, right, per_customer, cells), f"{CUSTOMER} bigint, name bigint, score bigint")


def recommend_products(w: Warehouse, per_customer: int = PER_CUSTOMER) -> DataFrame:
    """For every customer the ``per_customer`` best names not yet owned, best first; fewer if fewer score above 0.

    A name's score is its likeness to all names that the customer owns, added up; ties go to the smaller name.
    """
    names = stored_names(w)
    owned = owned_names(w, names)
    scores = best_in_blocks(owned, name_likeness(owned), names.count(), per_customer)
    best = top_k_per_group(scores, [CUSTOMER], [F.col("score").desc(), F.col("name")], per_customer)
    return best.join(names, "name").select(CUSTOMER, "rank", "product_name", "score")


RECOMMEND_PRODUCTS_SQL = f"""
WITH owned AS (SELECT DISTINCT sale_customer_id, product_name FROM fact_sales JOIN dim_product USING (sale_product_id)),
owners AS (SELECT product_name, COUNT(*) AS n FROM owned GROUP BY product_name),
common AS (
    SELECT a.product_name AS owned_name, b.product_name AS product_name, COUNT(*) AS n
    FROM owned a JOIN owned b USING (sale_customer_id) WHERE a.product_name <> b.product_name GROUP BY 1, 2
), likeness AS (
    SELECT owned_name, c.product_name, CAST(ROUND(c.n * 1000000 / SQRT(a.n::DOUBLE * b.n)) AS BIGINT) AS likeness
    FROM common c JOIN owners a ON a.product_name = owned_name JOIN owners b ON b.product_name = c.product_name
), scores AS (
    SELECT sale_customer_id, l.product_name, CAST(SUM(likeness) AS BIGINT) AS score
    FROM owned o JOIN likeness l ON o.product_name = owned_name GROUP BY 1, 2
)
SELECT sale_customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY sale_customer_id ORDER BY score DESC, product_name) AS INTEGER) AS rank,
       product_name, score
FROM scores ANTI JOIN owned USING (sale_customer_id, product_name) WHERE score > 0
QUALIFY rank <= {PER_CUSTOMER}
"""


def recommend_products_job(spark: SparkSession, base: str) -> DataFrame:
    return recommend_products(Warehouse.read(spark, base))

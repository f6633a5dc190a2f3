"""Products that are bought together, from clean invoice lines.

A basket is the set of distinct products on one invoice. Codes that don't start with a
digit, such as ``POST`` for postage, are services and no products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.cleaning import CLEAN_LINES_SQL
from clientele.session import materialize

#: Companions listed for each product.
COMPANIONS = 5


def baskets(clean: DataFrame) -> DataFrame:
    """``products`` of every basket, sorted. Lines without an invoice belong to no basket."""
    products = clean.where(F.col("invoice").isNotNull() & F.col("stock_code").rlike("^[0-9]"))
    return products.groupBy("invoice").agg(F.array_sort(F.collect_set("stock_code")).alias("products")).select("products")


def pair_counts(found: DataFrame) -> DataFrame:
    """``one`` < ``two`` and ``together``, the baskets that hold both.

    Equal baskets are merged first. Pairs are counted where a basket lies, before anything
    is shuffled, so what is exchanged is bounded by the pairs of the catalogue for each
    task. A basket holds a product once, so the catalogue bounds its size too.
    """
    merged = found.groupBy("products").agg(F.count(F.lit(1)).alias("_baskets"))
    # For each product of a basket, those after it: no product list is copied more than needed.
    first = merged.select("_baskets", "products", F.posexplode("products").alias("_at", "one"))
    later = F.slice("products", F.col("_at") + 2, F.size("products"))
    pairs = first.select("_baskets", "one", F.explode(later).alias("two"))
    return pairs.groupBy("one", "two").agg(F.sum("_baskets").alias("together"))


def product_companions(clean: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """Per product the ``companions`` others on most of its invoices, with confidence and lift.

    Ties go to the smaller code. Quantities and repeated lines don't matter. Products that
    were only ever bought alone have no row.
    """
    found = materialize(baskets(clean))
    held = found.select(F.explode("products").alias("stock_code")).groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets"))
    total = found.agg(F.count(F.lit(1))).scalar()
    pairs = pair_counts(found)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("one").alias("stock_code"), F.col("two").alias("companion")),
        F.struct(F.col("two").alias("stock_code"), F.col("one").alias("companion")),
    )).alias("_pair"), "together").select("_pair.*", "together")
    order = Window.partitionBy("stock_code").orderBy(F.desc("together"), "companion")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= companions)
    confidence = F.col("together") / F.col("baskets")
    return (
        best.join(held, "stock_code")
        .join(held.select(F.col("stock_code").alias("companion"), F.col("baskets").alias("_companion_baskets")), "companion")
        .select("stock_code", "rank", "companion", "together", "baskets", confidence.alias("confidence"),
                (confidence / (F.col("_companion_baskets") / total)).alias("lift"))
    )


# DuckDB statement over a view named invoice_lines.
PRODUCT_COMPANIONS_SQL = f"""
WITH held AS (SELECT DISTINCT invoice, stock_code FROM ({CLEAN_LINES_SQL})
              WHERE invoice IS NOT NULL AND regexp_matches(stock_code, '^[0-9]')),
sizes AS (SELECT stock_code, count(*) AS baskets FROM held GROUP BY stock_code),
total AS (SELECT count(DISTINCT invoice) AS n FROM held),
pairs AS (SELECT a.stock_code, b.stock_code AS companion, count(*) AS together
          FROM held a JOIN held b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY stock_code ORDER BY together DESC, companion) AS INTEGER) AS rank
           FROM pairs)
SELECT r.stock_code, r.rank, r.companion, r.together, s.baskets, r.together / s.baskets AS confidence,
       (r.together / s.baskets) / (c.baskets / total.n) AS lift
FROM ranked r JOIN sizes s USING (stock_code) JOIN sizes c ON c.stock_code = r.companion CROSS JOIN total
WHERE r.rank <= {COMPANIONS}
"""

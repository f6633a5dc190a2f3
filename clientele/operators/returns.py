"""What customers are worth after returns, from raw invoice lines.

A returned unit counts against its customer only as far as they bought the product before
and haven't yet returned it: tills also record returns of goods sold before the data
begins, and write-offs keyed as returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import exact_price
from clientele.operators.cleaning import clean_lines

_MONEY = "decimal(38,4)"


def return_lines(raw: DataFrame) -> DataFrame:
    """Cancelled lines of known customers with a price: ``units`` returned at ``price`` each."""
    price = F.col("price")
    wanted = F.col("customer_id").isNotNull() & F.col("invoice").startswith("C") & (F.col("quantity") != 0) & (price > 0) & ~F.isnan(price)
    return raw.where(wanted).select(
        "customer_id", "stock_code", "invoice_date", F.abs(F.col("quantity").cast("long")).alias("units"), exact_price("price").alias("price"),
    )


def returns_reconciliation(raw: DataFrame) -> DataFrame:
    """Per customer: ``gross`` spend, ``returned`` and ``uncovered`` value, and ``net`` = gross - returned.

    Purchases count before returns of the same moment, cheaper returns before dearer ones.
    Lines without a date or product cover nothing and aren't covered.

    How many units are left to return is a running sum that can't fall below 0. What it
    would have fallen below is the lowest point of the plain running sum, so two running
    aggregates replace a walk through the lines. Lines of one customer, product, moment
    and price are added up before the shuffle.
    """
    bought = clean_lines(raw).select(
        "customer_id", "stock_code", "invoice_date", F.col("quantity").cast("long").alias("bought"), F.lit(0).cast("long").alias("units"),
        F.lit(None).cast("decimal(18,4)").alias("price"), "revenue",
    )
    back = return_lines(raw).withColumns({"bought": F.lit(0).cast("long"), "revenue": F.lit(0).cast("decimal(29,4)")})
    moments = bought.unionByName(back).groupBy("customer_id", "stock_code", "invoice_date", "price").agg(
        F.sum("bought").alias("bought"), F.sum("units").alias("units"), F.sum("revenue").cast(_MONEY).alias("revenue"),
    )
    # A purchase has no price here and null comes first, so purchases precede returns.
    known = F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy(F.col("invoice_date").asc_nulls_first(), F.col("price").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = moments.withColumn("_left", F.sum(F.when(known, F.col("bought") - F.col("units")).otherwise(0)).over(so_far))
    # Units returned so far that nothing covered.
    lowest = summed.withColumn("_missing", F.greatest(F.lit(0), -F.min("_left").over(so_far)))
    before = F.lag("_missing", 1, 0).over(Window.partitionBy("customer_id", "stock_code").orderBy(
        F.col("invoice_date").asc_nulls_first(), F.col("price").asc_nulls_first()))
    settled = lowest.withColumn("_uncovered", F.when(known, F.col("_missing") - before).otherwise(F.col("units")))

    def worth(units):
        return F.coalesce(F.sum(units.cast("decimal(18,0)") * F.col("price")), F.lit(0)).cast(_MONEY)

    return settled.groupBy("customer_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(_MONEY).alias("gross"),
        worth(F.col("units") - F.col("_uncovered")).alias("returned"),
        worth(F.col("_uncovered")).alias("uncovered"),
    ).withColumn("net", (F.col("gross") - F.col("returned")).cast(_MONEY))

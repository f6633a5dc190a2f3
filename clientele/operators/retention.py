"""Retention of customer cohorts, and churn month by month, from clean invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.columns import int_div
from clientele.operators.cleaning import CLEAN_LINES_SQL
from clientele.operators.features import CHURN_THRESHOLD_DAYS
from clientele.session import materialize


def _month_name(month) -> Column:
    """``yyyy-mm`` of a month counted from year 0."""
    return F.format_string("%04d-%02d", int_div(month, F.lit(12)), F.pmod(month, F.lit(12)) + 1)


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: who bought again, and for how much.

    Lines without a date are left out. The lines are combined per customer and
    month before anything is compared, so a customer with very many lines costs
    one row a month. Months without purchases are listed with zeros.
    """
    month = _month_number(F.col("invoice_date")).alias("_month")
    monthly = clean.where(F.col("invoice_date").isNotNull()).groupBy("customer_id", month).agg(
        F.sum("revenue").alias("_revenue")
    )
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    bought = monthly.withColumn("_cohort", first).groupBy("_cohort", "_month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("_revenue").alias("revenue")
    )
    latest = bought.agg(F.max("_month")).scalar()
    grid = bought.where(F.col("_month") == F.col("_cohort")).select(
        "_cohort", F.col("active").alias("cohort_size"),
        F.explode(F.sequence(F.col("_cohort"), latest)).alias("_month"),
    )
    active = F.coalesce("active", F.lit(0))
    return grid.join(bought, ["_cohort", "_month"], "left").select(
        _month_name(F.col("_cohort")).alias("cohort"),
        (F.col("_month") - F.col("_cohort")).cast("int").alias("months_since"),
        "cohort_size", active.alias("active"),
        (active.cast("double") / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    )


def churn_trend(clean: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS) -> DataFrame:
    """Per calendar month: customers so far, those lost, newly lost and won back, and the spend behind the newly lost.

    A customer is lost at the end of a month (or at the snapshot, if that is earlier) when
    more than ``threshold_days`` whole days have passed since their last purchase. Lines
    without a date are left out.

    Between two purchases a customer can be lost once, at a month that follows from the
    first of them, and is won back in the month of the second. So each customer costs one
    row for every month with a purchase, not one for every month of the data.
    """
    at = F.col("invoice_date")
    monthly = materialize(clean.where(at.isNotNull()).groupBy("customer_id", _month_number(at).alias("_month")).agg(
        F.max(at).alias("_last"), F.sum("revenue").alias("_revenue")
    ))
    ends = monthly.agg(F.min("_month").alias("first"), F.max("_month").alias("last"),
                       (F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    final, snapshot = ends.select("last").scalar(), ends.select("snapshot").scalar()
    of_customer = Window.partitionBy("customer_id").orderBy("_month")
    # The first moment at which the customer counts as lost, and the first month that ends then or later.
    lost = F.col("_last") + F.make_dt_interval(days=F.lit(threshold_days + 1))
    month = _month_number(lost) - (lost == F.date_trunc("month", lost)).cast("int")
    steps = monthly.select(
        "_month", F.lag("_month").over(of_customer).isNull().alias("_new"), F.lead("_month").over(of_customer).alias("_next"),
        F.sum("_revenue").over(of_customer).alias("_spent"), month.alias("_lost"), lost.alias("_lost_at"),
    ).withColumn("_is_lost", (F.col("_lost") < F.coalesce("_next", final + 1)) & ((F.col("_lost") < final) | (F.col("_lost_at") <= snapshot)))
    none = F.lit(0).cast("long")
    events = steps.select(F.explode(F.array(
        F.struct(F.col("_month"), F.col("_new").cast("long").alias("_joined"), none.alias("_gone"), none.alias("_back"),
                 F.lit(0).cast("decimal(38,4)").alias("_value")),
        F.struct(F.when(F.col("_is_lost"), F.col("_lost")).alias("_month"), none.alias("_joined"), F.lit(1).cast("long").alias("_gone"),
                 none.alias("_back"), F.col("_spent").cast("decimal(38,4)").alias("_value")),
        F.struct(F.when(F.col("_is_lost"), F.col("_next")).alias("_month"), none.alias("_joined"), none.alias("_gone"),
                 F.lit(1).cast("long").alias("_back"), F.lit(0).cast("decimal(38,4)").alias("_value")),
    )).alias("_event")).select("_event.*").where("_month IS NOT NULL")
    counted = events.groupBy("_month").agg(*[F.sum(c).alias(c) for c in ("_joined", "_gone", "_back", "_value")])
    months = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("_month"))
    # One row a month from here on.
    so_far = Window.orderBy("_month")
    rows = months.join(counted, "_month", "left").fillna(0, ["_joined", "_gone", "_back"])
    customers, churned = F.sum("_joined").over(so_far), F.sum(F.col("_gone") - F.col("_back")).over(so_far)
    return rows.select(
        _month_name(F.col("_month")).alias("month"), customers.alias("customers"), churned.alias("churned"),
        F.col("_gone").alias("newly_churned"), F.col("_back").alias("won_back"), (churned / customers).alias("churn_rate"),
        F.coalesce("_value", F.lit(0)).cast("decimal(38,4)").alias("revenue_lost"),
    )


def _month_number(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at) - 1


# DuckDB statement over a view named invoice_lines: every customer is looked at in every month.
CHURN_TREND_SQL = f"""
WITH clean AS (SELECT * FROM ({CLEAN_LINES_SQL}) WHERE invoice_date IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(invoice_date)), max(invoice_date), INTERVAL 1 MONTH)) AS TIMESTAMP) AS m,
                  max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM clean),
ends AS (SELECT m, least(m + INTERVAL 1 MONTH, snapshot) AS e FROM months),
states AS (SELECT m, customer_id, date_sub('day', max(invoice_date), e) > {CHURN_THRESHOLD_DAYS} AS lost, sum(revenue) AS spent
           FROM ends JOIN clean ON invoice_date < e GROUP BY m, e, customer_id),
changes AS (SELECT *, coalesce(lag(lost) OVER (PARTITION BY customer_id ORDER BY m), false) AS before FROM states)
SELECT strftime(m, '%Y-%m') AS month, count(*) AS customers, count(*) FILTER (lost) AS churned,
       count(*) FILTER (lost AND NOT before) AS newly_churned, count(*) FILTER (before AND NOT lost) AS won_back,
       count(*) FILTER (lost) / count(*) AS churn_rate,
       CAST(coalesce(sum(spent) FILTER (lost AND NOT before), 0) AS DECIMAL(38,4)) AS revenue_lost
FROM changes GROUP BY m
"""


# DuckDB statement over a view named invoice_lines.
COHORT_RETENTION_SQL = f"""
WITH clean AS (SELECT *, date_trunc('month', invoice_date) AS month FROM ({CLEAN_LINES_SQL})
               WHERE invoice_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM clean GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS TIMESTAMP) AS month
           FROM clean),
bought AS (SELECT cohort, month, count(DISTINCT customer_id) AS active, sum(revenue) AS revenue
           FROM clean JOIN firsts USING (customer_id) GROUP BY cohort, month)
SELECT strftime(s.cohort, '%Y-%m') AS cohort, CAST(date_diff('month', s.cohort, m.month) AS INTEGER) AS months_since,
       s.cohort_size, coalesce(b.active, 0) AS active, coalesce(b.active, 0) / s.cohort_size AS retention,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(38,4)) AS revenue
FROM sizes s JOIN months m ON m.month >= s.cohort
LEFT JOIN bought b ON b.cohort = s.cohort AND b.month = m.month
"""

"""Per-customer features from clean invoice lines.

The customer table is built from grouped aggregates over the lines, which sum them
up to visits (partial aggregation on the map side, so one account holding a large
share of the lines is combined before the shuffle), one skew-proof gap computation,
and ranking steps on the much smaller customer table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions import elapsed_days, quintile_bucket
from clientele.operators.cleaning import CLEAN_LINES_SQL
from clientele.operators.ranking import global_positions
from clientele.session import materialize, tasks_for

log = logging.getLogger(__name__)

CHURN_THRESHOLD_DAYS = 90

FEATURE_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "first_purchase", "last_purchase",
    "n_products", "avg_basket", "country", "churn", "avg_days_between_purchases",
    "favorite_month", "r_score", "f_score", "m_score", "rfm_score",
]


def snapshot_date(clean: DataFrame) -> DataFrame:
    """One row: the latest invoice date plus exactly 24 hours (null without dates)."""
    return clean.agg((F.max("invoice_date") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))


def customer_aggregates(clean: DataFrame) -> DataFrame:
    """Per customer: first and last purchase, distinct invoices and products, revenue and lines."""
    return clean.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.min("invoice_date").alias("first_purchase"),
        F.count_distinct("invoice").alias("frequency"),
        F.count_distinct("stock_code").alias("n_products"),
        F.sum("revenue").alias("monetary"),
        F.count(F.lit(1)).alias("lines"),
    )


def snapshot_from_customers(customers: DataFrame) -> DataFrame:
    """The snapshot from per-customer last purchases; on a stored customer table no line is read again."""
    return customers.agg((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))


def with_recency(customers: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Add recency: whole days from the last purchase to the snapshot."""
    if snapshot is None:
        snapshot = snapshot_from_customers(customers)
    # A scalar subquery: computed once and inlined as a value.
    return customers.withColumn("recency", elapsed_days(F.col("last_purchase"), snapshot.select("snapshot").scalar()))


def rfm_metrics(clean: DataFrame) -> DataFrame:
    """Per customer: recency in whole days, distinct invoices, total revenue."""
    base = with_recency(customer_aggregates(clean), snapshot_date(clean))
    return base.select("customer_id", "recency", "frequency", "monetary")


def customer_profile(clean: DataFrame) -> DataFrame:
    """Per customer: first and last purchase, distinct products, mean revenue per line."""
    base = customer_aggregates(clean)
    return base.select(
        "customer_id", "first_purchase", "last_purchase", "n_products",
        (F.col("monetary").cast("double") / F.col("lines")).alias("avg_basket"),
    )


def modal_country(clean: DataFrame) -> DataFrame:
    """Per customer: the country on most lines, the smallest on a tie."""
    return clean.groupBy("customer_id").agg(F.mode("country", deterministic=True).alias("country"))


def favorite_month(clean: DataFrame) -> DataFrame:
    """Per customer: the month of year on most lines, years pooled, smallest on a tie."""
    return clean.groupBy("customer_id").agg(
        F.mode(F.month("invoice_date"), deterministic=True).alias("favorite_month")
    )


def purchase_gaps(clean: DataFrame, chunk: str = "hour") -> DataFrame:
    """Per customer with two or more lines: mean whole-day gap between consecutive lines.

    Lines of one customer and moment, such as those of one invoice, are counted together
    first, as there is no gap between them.
    """
    return _gaps_between(clean.groupBy("customer_id", "invoice_date").agg(F.count(F.lit(1)).alias("_n")), chunk)


def _gaps_between(moments: DataFrame, chunk: str = "hour") -> DataFrame:
    """``purchase_gaps`` from the number of lines (``_n``) per customer and moment."""
    return _mean_gaps(_moment_totals(moments, ["_n"], chunk)).where(F.col("_n") > 1).select("customer_id", "avg_gap_days")


def _mean_gaps(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_gap_days", F.try_divide(F.col("_days").cast("double"), F.col("_gaps").cast("double")))


def _moment_totals(moments: DataFrame, sums: list[str], chunk: str = "hour") -> DataFrame:
    """Per customer: the sums of ``sums``, first and last purchase, and days and number of the gaps between lines.

    ``moments`` holds the number of lines in ``_n``. A window partitioned by customer alone
    would put one very large account in a single task. The moments are instead windowed by
    (customer, time chunk) - an hour by default - which spreads such an account over many
    tasks. The gap between the last line of one chunk and the first line of the next comes
    from a second window over the per-(customer, chunk) table, which holds at most one row
    per customer per chunk of the data's time span.
    """
    moments = moments.select("customer_id", "invoice_date", *sums, F.date_trunc(chunk, "invoice_date").alias("_chunk"))
    inside = Window.partitionBy("customer_id", "_chunk").orderBy("invoice_date")
    gaps = moments.withColumn("_gap", elapsed_days(F.lag("invoice_date").over(inside), F.col("invoice_date")))
    # Already partitioned by (customer, chunk): this aggregate needs no new shuffle.
    chunks = gaps.groupBy("customer_id", "_chunk").agg(
        F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"),
        *[F.sum(c).alias(c) for c in sums], F.sum("_gap").alias("_days"),
    )
    across = Window.partitionBy("customer_id").orderBy("_chunk")
    between = chunks.withColumn("_gap", elapsed_days(F.lag("_last").over(across), F.col("_first")))
    dated = F.sum(F.when(F.col("_chunk").isNotNull(), F.col("_n")).otherwise(0))
    return between.groupBy("customer_id").agg(
        F.max("_last").alias("last_purchase"), F.min("_first").alias("first_purchase"), *[F.sum(c).alias(c) for c in sums],
        F.sum(F.coalesce("_days", F.lit(0)) + F.coalesce("_gap", F.lit(0))).alias("_days"),
        F.greatest(dated - 1, F.lit(0)).alias("_gaps"),
    )


def attach_behavior(customers: DataFrame, gaps: DataFrame) -> DataFrame:
    """Add the mean purchase gap, falling back to recency for single-line customers."""
    return with_gap_or_recency(customers.join(gaps, "customer_id", "left"))


def with_gap_or_recency(customers: DataFrame) -> DataFrame:
    """``avg_gap_days`` as avg_days_between_purchases, with recency where there is none."""
    return customers.withColumn(
        "avg_days_between_purchases",
        F.coalesce(F.col("avg_gap_days"), F.col("recency").cast("double")),
    ).drop("avg_gap_days")


def churn_flag(recency_col: str = "recency", threshold_days: int = CHURN_THRESHOLD_DAYS):
    """1 when recency is strictly above the threshold, else 0."""
    return F.coalesce(F.col(recency_col) > F.lit(threshold_days), F.lit(False)).cast("int")


def churn_label(rfm: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS) -> DataFrame:
    """customer_id, recency and the churn flag."""
    return rfm.select("customer_id", "recency", churn_flag("recency", threshold_days).alias("churn"))


def churn_rate(labels: DataFrame) -> DataFrame:
    """One row: customers, churners and their share (null without customers)."""
    return labels.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn") == 1).alias("churners")
    ).withColumn(
        "churn_rate", F.try_divide(F.col("churners").cast("double"), F.col("customers").cast("double"))
    )


def with_recency_score(customers: DataFrame) -> DataFrame:
    """Add r_score: recent customers score 5, equal recencies share a score.

    The position of a recency is 1 + the customers with a strictly smaller one,
    read from the recency histogram: one row per distinct number of days, so
    it is bounded by the span of the data in days, which makes it small enough to
    broadcast. Customers without a dated sale come last and score 1, or 5 if there are
    no others.
    """
    histogram = customers.groupBy("recency").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy(F.col("recency").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    ranks = histogram.select(
        F.col("recency").alias("_recency"),
        (F.coalesce(F.sum("_count").over(before), F.lit(0)) + 1).alias("_r"),
        F.sum("_count").over(everything).alias("_n"),
    )
    return customers.join(F.broadcast(ranks), F.col("recency").eqNullSafe(F.col("_recency")), "left").withColumn(
        "r_score", (6 - quintile_bucket("_r", "_n")).cast("int")
    ).drop("_r", "_n", "_recency")


def with_position_score(customers: DataFrame, value: str, score: str,
                        num_partitions: int | None = None) -> DataFrame:
    """Add a quintile score of ``value``, ties split by customer id."""
    ranked = global_positions(
        customers, [value, "customer_id"], position="_r", total="_n", num_partitions=num_partitions
    )
    return ranked.withColumn(score, quintile_bucket("_r", "_n")).drop("_r", "_n")


def with_rfm_scores(customers: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Add r_score, f_score, m_score and their sum rfm_score.

    Each score passes over ``customers`` again, so give it a stored table.
    """
    scored = with_recency_score(customers)
    scored = with_position_score(scored, "frequency", "f_score", num_partitions)
    scored = with_position_score(scored, "monetary", "m_score", num_partitions)
    return scored.withColumn("rfm_score", F.col("r_score") + F.col("f_score") + F.col("m_score"))


def recency_score(rfm: DataFrame) -> DataFrame:
    return with_recency_score(rfm).select("customer_id", "recency", "r_score")


def frequency_score(rfm: DataFrame) -> DataFrame:
    return with_position_score(rfm, "frequency", "f_score").select("customer_id", "frequency", "f_score")


def monetary_score(rfm: DataFrame) -> DataFrame:
    return with_position_score(rfm, "monetary", "m_score").select("customer_id", "monetary", "m_score")


def rfm_score(rfm: DataFrame) -> DataFrame:
    return with_rfm_scores(materialize(rfm)).select("customer_id", "r_score", "f_score", "m_score", "rfm_score")


def customer_features(clean: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS,
                      num_partitions: int | None = None) -> DataFrame:
    """The 16-column customer feature table from clean lines, one row per customer.

    The lines are read three times: for the visits, the products and the
    modes. What follows works on the stored customer table.
    """
    with tasks_for(clean.sparkSession, clean.count()):
        base = materialize(line_features(clean))
    return compared_customers(with_recency(base), threshold_days, num_partitions)


def compared_customers(base: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS, num_partitions: int | None = None) -> DataFrame:
    """The feature table from ``line_features`` with recency: what compares a customer with the others."""
    base = base.withColumn("avg_basket", F.col("monetary").cast("double") / F.col("lines"))
    base = base.withColumn("churn", churn_flag("recency", threshold_days))
    return with_rfm_scores(with_gap_or_recency(base), num_partitions).select(*FEATURE_COLUMNS)


def features_as_of(clean: DataFrame, cutoffs: list[dt.datetime]) -> list[DataFrame]:
    """The customer feature table as it stood at each cutoff, from the same passes over the lines.

    A state holds the customers with a line before its cutoff, and only those lines
    count; recency runs up to the cutoff. Lines without a date are in no state.
    """
    states = F.array_compact(F.array(*[
        F.when(F.col("invoice_date") < moment(at), F.lit(k)) for k, at in enumerate(cutoffs)
    ]))
    # A customer at one cutoff is a key of its own, so the aggregates over lines serve all states at once.
    dealt = clean.withColumn("_state", F.explode(states)).withColumn("customer_id", F.struct("_state", "customer_id"))
    with tasks_for(clean.sparkSession, clean.count() * len(cutoffs)):
        base = materialize(line_features(dealt.drop("_state")))
    out = []
    for k, at in enumerate(cutoffs):
        state = base.where(F.col("customer_id._state") == k).withColumn("customer_id", F.col("customer_id.customer_id"))
        out.append(compared_customers(state.withColumn("recency", elapsed_days(F.col("last_purchase"), moment(at)))))
    return out


def moment(at: dt.datetime) -> Column:
    """A time without zone as a value."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def bought_between(clean: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The customers with a line from ``start`` on and before ``end``."""
    return clean.where((F.col("invoice_date") >= moment(start)) & (F.col("invoice_date") < moment(end))).select("customer_id").distinct()


def line_features(clean: DataFrame) -> DataFrame:
    """Per customer: all that comes from the lines themselves, before anything compares customers.

    The lines are summed up to visits (customer, invoice and moment) first. Counting distinct
    invoices and products over the lines would shuffle each line once per counted column.
    """
    visits = clean.groupBy("customer_id", "invoice", "invoice_date").agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("monetary"))
    first = F.row_number().over(Window.partitionBy("customer_id", "invoice").orderBy("invoice_date")) == 1
    visits = visits.withColumn("frequency", (first & F.col("invoice").isNotNull()).cast("int"))
    base = _mean_gaps(_moment_totals(visits, ["_n", "frequency", "monetary"])).select(
        "customer_id", "last_purchase", "first_purchase", "frequency", "monetary", F.col("_n").alias("lines"),
        F.when(F.col("_n") > 1, F.col("avg_gap_days")).alias("avg_gap_days"),
    )
    products = clean.groupBy("customer_id", "stock_code").agg(F.count(F.lit(1)).alias("_n"))
    products = products.groupBy("customer_id").agg(F.count("stock_code").alias("n_products"))
    modes = clean.groupBy("customer_id").agg(
        F.mode("country", deterministic=True).alias("country"),
        F.mode(F.month("invoice_date"), deterministic=True).alias("favorite_month"),
    )
    return base.join(products, "customer_id").join(modes, "customer_id")


def line_features_by_state(clean: DataFrame, states: int) -> DataFrame:
    """``line_features`` of every state of a growing line table, with the state's number in ``_state``.

    A line counts from the state in its column ``_since`` on. What the lines of each state
    add is summed up once and carried on by running totals, so the lines are read as often
    for many states as for one.
    """
    arrival = ["customer_id", "_since"]
    added = clean.groupBy(*arrival).agg(
        F.max("invoice_date").alias("last_purchase"), F.min("invoice_date").alias("first_purchase"),
        F.sum("revenue").alias("monetary"), F.count(F.lit(1)).alias("lines"),
    )
    for column, name in (("invoice", "frequency"), ("stock_code", "n_products")):
        new = clean.where(F.col(column).isNotNull()).groupBy("customer_id", column).agg(F.min("_since").alias("_since"))
        added = added.join(new.groupBy(*arrival).agg(F.count(F.lit(1)).alias(name)), arrival, "left")
    for value, name in ((F.col("country"), "country"), (F.month("invoice_date"), "favorite_month")):
        counts = clean.select(*arrival, value.alias("_value")).where("_value IS NOT NULL").groupBy(*arrival, "_value").agg(F.count(F.lit(1)).alias("_n"))
        so_far = F.sum("_n").over(Window.partitionBy("customer_id", "_value").orderBy("_since"))
        # Counts only grow, so the best of all states up to one is the best of that state.
        best = counts.select(*arrival, F.struct((-so_far).alias("n"), F.col("_value").alias("value")).alias("_best"))
        added = added.join(best.groupBy(*arrival).agg(F.min("_best").alias(name)), arrival, "left")
    known = Window.partitionBy("customer_id").orderBy("_since")
    until = F.coalesce(F.lead("_since").over(known) - 1, F.lit(states - 1))
    totals = added.select(
        "customer_id", F.sequence("_since", until).alias("_states"),
        F.max("last_purchase").over(known).alias("last_purchase"), F.min("first_purchase").over(known).alias("first_purchase"),
        *[F.coalesce(F.sum(c).over(known), F.lit(0)).alias(c) for c in ("frequency", "n_products")],
        *[F.sum(c).over(known).alias(c) for c in ("monetary", "lines")],
        *[F.min(c).over(known)["value"].alias(c) for c in ("country", "favorite_month")],
    )
    totals = totals.withColumn("_state", F.explode("_states")).drop("_states")
    moments = clean.groupBy(*arrival, "invoice_date").agg(F.count(F.lit(1)).alias("_n"))
    moments = moments.withColumn("_state", F.explode(F.sequence("_since", F.lit(states - 1))))
    # A customer in one state is a key of its own.
    gaps = _gaps_between(moments.withColumn("customer_id", F.struct("_state", "customer_id")))
    return totals.join(gaps.select("customer_id.*", "avg_gap_days"), ["_state", "customer_id"], "left")


def behavior(clean: DataFrame) -> DataFrame:
    """Per customer: mean gap with its fallback to recency, and favourite month."""
    last = clean.groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"))
    base = with_recency(last, snapshot_date(clean)).join(favorite_month(clean), "customer_id")
    return attach_behavior(base, purchase_gaps(clean)).select(
        "customer_id", "avg_days_between_purchases", "favorite_month"
    )


# DuckDB statements over a view named invoice_lines. Elapsed days use
# date_sub, which counts whole periods, unlike date_diff.
CUSTOMER_BASE_SQL = f"""
clean AS ({CLEAN_LINES_SQL}),
snap AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM clean),
base AS (
  SELECT customer_id, max(invoice_date) AS last_purchase, min(invoice_date) AS first_purchase,
         count(DISTINCT invoice) AS frequency, count(DISTINCT stock_code) AS n_products,
         CAST(sum(revenue) AS DECIMAL(38,4)) AS monetary, count(*) AS lines
  FROM clean GROUP BY customer_id),
rfm AS (
  SELECT b.*, date_sub('day', b.last_purchase, s.snapshot) AS recency
  FROM base b CROSS JOIN snap s)
"""

SNAPSHOT_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM clean
"""

RFM_METRICS_SQL = f"""
WITH {CUSTOMER_BASE_SQL}
SELECT customer_id, CAST(recency AS BIGINT) AS recency, CAST(frequency AS BIGINT) AS frequency,
       monetary
FROM rfm
"""

CUSTOMER_PROFILE_SQL = f"""
WITH {CUSTOMER_BASE_SQL}
SELECT customer_id, first_purchase, last_purchase, CAST(n_products AS BIGINT) AS n_products,
       CAST(monetary AS DOUBLE) / lines AS avg_basket
FROM base
"""

MODE_CTES_SQL = """
country_counts AS (
  SELECT customer_id, country, count(*) AS n FROM clean WHERE country IS NOT NULL
  GROUP BY customer_id, country),
countries AS (
  SELECT customer_id, country FROM (
    SELECT customer_id, country,
           row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country) AS k
    FROM country_counts) WHERE k = 1),
month_counts AS (
  SELECT customer_id, month(invoice_date) AS m, count(*) AS n FROM clean
  WHERE invoice_date IS NOT NULL GROUP BY customer_id, month(invoice_date)),
months AS (
  SELECT customer_id, CAST(m AS INTEGER) AS favorite_month FROM (
    SELECT customer_id, m, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, m) AS k
    FROM month_counts) WHERE k = 1)
"""

MODAL_COUNTRY_SQL = f"""
WITH {CUSTOMER_BASE_SQL}, {MODE_CTES_SQL}
SELECT b.customer_id, c.country FROM base b LEFT JOIN countries c ON c.customer_id = b.customer_id
"""

FAVORITE_MONTH_SQL = f"""
WITH {CUSTOMER_BASE_SQL}, {MODE_CTES_SQL}
SELECT b.customer_id, m.favorite_month FROM base b LEFT JOIN months m ON m.customer_id = b.customer_id
"""

GAPS_SQL = """
stepped AS (
  SELECT customer_id,
         date_sub('day', lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date),
                  invoice_date) AS gap,
         row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date) AS k
  FROM clean),
gaps AS (
  SELECT customer_id, avg(gap) AS avg_gap_days FROM stepped WHERE k > 1 GROUP BY customer_id)
"""

PURCHASE_GAPS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}), {GAPS_SQL}
SELECT customer_id, CAST(avg_gap_days AS DOUBLE) AS avg_gap_days FROM gaps
"""

CHURN_LABEL_SQL = f"""
WITH {CUSTOMER_BASE_SQL}
SELECT customer_id, CAST(recency AS BIGINT) AS recency,
       CAST(coalesce(recency > 90, false) AS INTEGER) AS churn
FROM rfm
"""

CHURN_RATE_SQL = f"""
WITH {CUSTOMER_BASE_SQL}
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE recency > 90) AS BIGINT) AS churners,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE recency > 90) AS DOUBLE) / count(*) END AS churn_rate
FROM rfm
"""

# Quintile bucket of position r among n, in integers.
_BUCKET = "CASE WHEN {n} <= 1 THEN 1 ELSE greatest(1, (5 * ({r} - 1) + {n} - 2) // ({n} - 1)) END"

SCORES_SQL = f"""
{CUSTOMER_BASE_SQL},
scored AS (
  SELECT *,
    6 - {_BUCKET.format(r="(rank() OVER (ORDER BY recency))", n="(count(*) OVER ())")} AS r_score,
    {_BUCKET.format(r='(row_number() OVER (ORDER BY frequency, customer_id))',
                    n="(count(*) OVER ())")} AS f_score,
    {_BUCKET.format(r='(row_number() OVER (ORDER BY monetary, customer_id))',
                    n="(count(*) OVER ())")} AS m_score
  FROM rfm)
"""

RECENCY_SCORE_SQL = f"""
WITH {SCORES_SQL}
SELECT customer_id, CAST(recency AS BIGINT) AS recency, CAST(r_score AS INTEGER) AS r_score FROM scored
"""

FREQUENCY_SCORE_SQL = f"""
WITH {SCORES_SQL}
SELECT customer_id, CAST(frequency AS BIGINT) AS frequency, CAST(f_score AS INTEGER) AS f_score
FROM scored
"""

MONETARY_SCORE_SQL = f"""
WITH {SCORES_SQL}
SELECT customer_id, monetary, CAST(m_score AS INTEGER) AS m_score FROM scored
"""

RFM_SCORE_SQL = f"""
WITH {SCORES_SQL}
SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score
FROM scored
"""

CUSTOMER_FEATURES_BODY_SQL = f"""
{SCORES_SQL}, {GAPS_SQL}, {MODE_CTES_SQL},
features AS (
  SELECT s.customer_id, CAST(s.recency AS BIGINT) AS recency, CAST(s.frequency AS BIGINT) AS frequency,
         s.monetary, s.first_purchase, s.last_purchase, CAST(s.n_products AS BIGINT) AS n_products,
         CAST(s.monetary AS DOUBLE) / s.lines AS avg_basket, c.country,
         CAST(coalesce(s.recency > 90, false) AS INTEGER) AS churn,
         CAST(coalesce(g.avg_gap_days, CAST(s.recency AS DOUBLE)) AS DOUBLE) AS avg_days_between_purchases,
         m.favorite_month, CAST(s.r_score AS INTEGER) AS r_score, CAST(s.f_score AS INTEGER) AS f_score,
         CAST(s.m_score AS INTEGER) AS m_score,
         CAST(s.r_score + s.f_score + s.m_score AS INTEGER) AS rfm_score
  FROM scored s
  LEFT JOIN gaps g ON g.customer_id = s.customer_id
  LEFT JOIN countries c ON c.customer_id = s.customer_id
  LEFT JOIN months m ON m.customer_id = s.customer_id)
"""

CUSTOMER_FEATURES_SQL = f"""
WITH {CUSTOMER_FEATURES_BODY_SQL}
SELECT * FROM features
"""

BEHAVIOR_SQL = f"""
WITH {CUSTOMER_FEATURES_BODY_SQL}
SELECT customer_id, avg_days_between_purchases, favorite_month FROM features
"""

"""Expected-result SQL (DuckDB dialect) stating what the retail and feed jobs return.

Each constant is a complete query over views named after the input tables
(``retail_lines``, ``grocery_orders``, ``subscription_payments``). The SQL is
written independently of the Spark plans, with plain window functions over
the whole population, and tests compare the two on small tables.
"""

_MISSING = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"


def _missing(col: str) -> str:
    return f"(trim({col}) IS NULL OR trim({col}) IN {_MISSING})"


_TS = ("coalesce(try_strptime(trim(invoice_date), '%Y-%m-%d %H:%M:%S'), "
       "try_strptime(trim(invoice_date), '%m/%d/%Y %H:%M'))")

# Retail lines tagged with the first cleaning rule that stops them.
TAGGED_RETAIL_LINES_SQL = f"""
SELECT *,
  CASE
    WHEN coalesce(starts_with(invoice, 'C') OR starts_with(invoice, 'A'), false) THEN 'reversal'
    WHEN {_missing('customer_id')} THEN 'no_customer'
    WHEN try_cast(trim(customer_id) AS DECIMAL(38,6)) IS NULL THEN 'bad_customer_id'
    WHEN (NOT {_missing('quantity')} AND try_cast(trim(quantity) AS DECIMAL(18,4)) IS NULL)
      OR (NOT {_missing('price')} AND try_cast(trim(price) AS DECIMAL(18,4)) IS NULL) THEN 'bad_number'
    WHEN NOT coalesce(try_cast(trim(quantity) AS DECIMAL(18,4)) > 0
                      AND try_cast(trim(price) AS DECIMAL(18,4)) > 0, false) THEN 'not_positive'
    WHEN {_TS} IS NULL THEN 'bad_date'
    ELSE 'kept'
  END AS clean_tag
FROM retail_lines
"""

# Cleaned retail purchase lines.
CLEAN_RETAIL_LINES_SQL = f"""
SELECT
  CAST(CAST(trunc(CAST(trim(customer_id) AS DECIMAL(38,6))) AS HUGEINT) AS VARCHAR) AS customer_id,
  invoice,
  {_TS} AS invoice_date,
  CAST(trim(quantity) AS DECIMAL(18,4)) AS quantity,
  CAST(trim(price) AS DECIMAL(18,4)) AS price,
  CAST(CAST(trim(quantity) AS DECIMAL(18,4)) * CAST(trim(price) AS DECIMAL(18,4)) AS DECIMAL(38,8)) AS revenue,
  stock_code, description, country, extract_date
FROM ({TAGGED_RETAIL_LINES_SQL}) t
WHERE clean_tag = 'kept'
"""

# Lines removed by each rule and the lines and revenue kept.
CLEANING_AUDIT_SQL = f"""
WITH t AS ({TAGGED_RETAIL_LINES_SQL}),
counted AS (
  SELECT clean_tag AS rule, count(*) AS lines,
         sum(CASE WHEN clean_tag = 'kept'
                  THEN CAST(trim(quantity) AS DECIMAL(18,4)) * CAST(trim(price) AS DECIMAL(18,4)) END) AS revenue
  FROM t GROUP BY clean_tag),
rules AS (SELECT * FROM (VALUES ('reversal'), ('no_customer'), ('not_positive'), ('kept')) v(rule))
SELECT coalesce(r.rule, c.rule) AS rule, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines,
       CASE WHEN coalesce(r.rule, c.rule) = 'kept' THEN CAST(coalesce(c.revenue, 0) AS DOUBLE) END AS revenue
FROM rules r FULL OUTER JOIN counted c ON r.rule = c.rule
"""


def _metrics(lines: str) -> str:
    return f"""
SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice) AS frequency,
       sum(revenue) AS monetary
FROM ({lines}) l GROUP BY customer_id"""


# The score of rank k of n, and the segment of three scores.
_SCORE = "CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * ({k} - 1) + n - 2) // (n - 1)) END AS INTEGER)"
_SEGMENT = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'New Customers'
    WHEN r_score >= 3 AND f_score >= 2 AND m_score >= 2 THEN 'Potential Loyalists'
    WHEN r_score >= 3 AND f_score <= 2 AND m_score <= 2 THEN 'Promising'
    WHEN r_score = 2 AND f_score >= 3 AND m_score >= 3 THEN 'Need Attention'
    WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'Cannot Lose Them'
    WHEN r_score <= 2 AND f_score >= 2 AND m_score >= 2 THEN 'At Risk'
    WHEN r_score >= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating'
    ELSE 'Lost'
  END"""


def _scores(lines: str) -> str:
    return f"""
WITH m AS ({_metrics(lines)}),
s AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot, count(*) AS n FROM m),
r AS (
  SELECT m.*, s.n,
         CAST((epoch_us(s.snapshot) - epoch_us(m.last_purchase)) // 86400000000 AS BIGINT) AS recency
  FROM m, s),
k AS (
  SELECT r.*,
    row_number() OVER (ORDER BY recency DESC, customer_id) AS rr,
    row_number() OVER (ORDER BY frequency, customer_id) AS fr,
    row_number() OVER (ORDER BY monetary, customer_id) AS mr
  FROM r),
sc AS (
  SELECT customer_id, last_purchase, recency, CAST(frequency AS BIGINT) AS frequency, monetary, rr, fr, mr, n,
    {_SCORE.format(k='rr')} AS r_score,
    {_SCORE.format(k='fr')} AS f_score,
    {_SCORE.format(k='mr')} AS m_score
  FROM k)
SELECT customer_id, last_purchase, recency, frequency, monetary, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
  r_score + f_score + m_score AS rfm_numeric,
  {_SEGMENT} AS segment,
  rr AS recency_rank, fr AS frequency_rank, mr AS monetary_rank
FROM sc"""


def _published(scores: str) -> str:
    return f"""
SELECT customer_id, last_purchase, recency, frequency, CAST(monetary AS DOUBLE) AS monetary,
       r_score, f_score, m_score, rfm_score, rfm_numeric, segment
FROM ({scores}) x"""


_FEED = "SELECT customer_id, invoice, CAST(invoicedate AS TIMESTAMP) AS invoice_date, " \
        "CAST(revenue AS DECIMAL(28,10)) AS revenue FROM {table}"
GROCERY_LINES_SQL = _FEED.format(table="grocery_orders")
SUBSCRIPTION_LINES_SQL = _FEED.format(table="subscription_payments")

# Scored retail customers, with their three ranks.
RETAIL_SCORES_SQL = _scores(CLEAN_RETAIL_LINES_SQL)
# The published scored customer tables of each data set.
RFM_SEGMENTATION_SQL = _published(RETAIL_SCORES_SQL)
RFM_SEGMENTATION_GROCERY_SQL = _published(_scores(GROCERY_LINES_SQL))
RFM_SEGMENTATION_SUBSCRIPTIONS_SQL = _published(_scores(SUBSCRIPTION_LINES_SQL))

# Unique ranks of every retail customer.
GLOBAL_RANK_SQL = f"""
SELECT customer_id, recency_rank, frequency_rank, monetary_rank FROM ({RETAIL_SCORES_SQL}) x"""

# Per-customer metrics of the cleaned retail lines.
CUSTOMER_METRICS_SQL = f"""
SELECT customer_id, last_purchase, CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DOUBLE) AS monetary
FROM ({_metrics(CLEAN_RETAIL_LINES_SQL)}) x"""

# One-row profile of the cleaned retail lines.
DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(min(invoice_date) AS DATE) AS first_date, CAST(max(invoice_date) AS DATE) AS last_date
FROM ({CLEAN_RETAIL_LINES_SQL}) c"""

# Per-segment overview.
SEGMENT_SUMMARY_SQL = f"""
WITH s AS ({RETAIL_SCORES_SQL}),
g AS (SELECT segment, count(*) AS customers, sum(recency) AS rec, sum(frequency) AS freq, sum(monetary) AS spend
      FROM s GROUP BY segment)
SELECT segment, customers,
  CAST(rec AS DOUBLE) / customers AS avg_recency,
  CAST(freq AS DOUBLE) / customers AS avg_frequency,
  CAST(spend AS DOUBLE) / customers AS avg_monetary,
  CAST(spend AS DOUBLE) AS total_revenue,
  round_even(100.0 * customers / sum(customers) OVER (), 1) AS pct_customers,
  round_even(100.0 * CAST(spend AS DOUBLE) / CAST(sum(spend) OVER () AS DOUBLE), 1) AS pct_revenue
FROM g"""

# Revenue of lapsed valuable customers.
REVENUE_AT_RISK_SQL = f"""
WITH s AS ({RETAIL_SCORES_SQL})
SELECT CAST(count(*) FILTER (WHERE segment IN ('At Risk', 'Cannot Lose Them')) AS BIGINT) AS at_risk_customers,
  CAST(coalesce(sum(monetary) FILTER (WHERE segment IN ('At Risk', 'Cannot Lose Them')), 0) AS DOUBLE)
    AS at_risk_revenue,
  100.0 * CAST(coalesce(sum(monetary) FILTER (WHERE segment IN ('At Risk', 'Cannot Lose Them')), 0) AS DOUBLE)
    / CAST(sum(monetary) AS DOUBLE) AS pct_of_total
FROM s"""

# Headline figures.
HEADLINE_KPIS_SQL = f"""
WITH c AS ({CLEAN_RETAIL_LINES_SQL}), s AS ({RETAIL_SCORES_SQL}),
inv AS (SELECT invoice, sum(revenue) AS total FROM c WHERE invoice IS NOT NULL GROUP BY invoice)
SELECT (SELECT count(*) FROM s) AS customers,
       (SELECT CAST(sum(revenue) AS DOUBLE) FROM c) AS total_revenue,
       (SELECT CAST(sum(total) AS DOUBLE) / count(*) FROM inv) AS avg_order_value,
       (SELECT CAST(sum(frequency) AS DOUBLE) / count(*) FROM s) AS avg_frequency,
       (SELECT CAST(sum(recency) AS DOUBLE) / count(*) FROM s) AS avg_recency"""

# Mean spend per recency and frequency score pair.
RF_SPEND_MATRIX_SQL = f"""
WITH s AS ({RETAIL_SCORES_SQL}),
grid AS (SELECT CAST(r AS INTEGER) AS r_score, CAST(f AS INTEGER) AS f_score
         FROM range(1, 6) a(r), range(1, 6) b(f))
SELECT g.r_score, g.f_score, count(s.customer_id) AS customers,
       coalesce(CAST(sum(s.monetary) AS DOUBLE) / count(s.customer_id), 0.0) AS avg_monetary
FROM grid g LEFT JOIN s ON s.r_score = g.r_score AND s.f_score = g.f_score
GROUP BY g.r_score, g.f_score"""


def _cohort_counts(lines: str) -> str:
    return f"""
WITH p AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS order_month
           FROM ({lines}) l),
c AS (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM p)
SELECT cohort_month,
  CAST((year(order_month) * 12 + month(order_month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER)
    AS cohort_index,
  count(*) AS customers
FROM c GROUP BY ALL"""


def _retention(counts: str) -> str:
    return f"""
WITH c AS ({counts}),
keep_m AS (SELECT cohort_month FROM (SELECT DISTINCT cohort_month FROM c) ORDER BY cohort_month DESC LIMIT 18),
keep_i AS (SELECT cohort_index FROM (SELECT DISTINCT cohort_index FROM c) ORDER BY cohort_index LIMIT 13),
size AS (SELECT cohort_month, customers AS size FROM c WHERE cohort_index = 0)
SELECT c.cohort_month, c.cohort_index, c.customers,
       round_even(1000.0 * c.customers / size.size, 0) / 1000 AS retention
FROM c JOIN size USING (cohort_month)
WHERE c.cohort_month IN (SELECT cohort_month FROM keep_m) AND c.cohort_index IN (SELECT cohort_index FROM keep_i)"""


# Untrimmed cohort activity counts.
COHORT_COUNTS_SQL = _cohort_counts(CLEAN_RETAIL_LINES_SQL)
# Trimmed retention matrices.
COHORT_RETENTION_REPORT_SQL = _retention(COHORT_COUNTS_SQL)
SUBSCRIPTION_COHORT_RETENTION_SQL = _retention(_cohort_counts(SUBSCRIPTION_LINES_SQL))

# Average retention curve.
RETENTION_CURVE_SQL = f"""
SELECT cohort_index, 100.0 * avg(retention) AS retention_pct, count(retention) AS cohorts
FROM ({COHORT_RETENTION_REPORT_SQL}) m GROUP BY cohort_index"""


def _funnel(lines: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS order_date FROM ({lines}) l),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS n FROM d)
SELECT customer_id, min(order_date) FILTER (WHERE n = 1) AS first_date,
       min(order_date) FILTER (WHERE n = 2) AS second_date,
       CAST(date_diff('day', min(order_date) FILTER (WHERE n = 1), min(order_date) FILTER (WHERE n = 2)) AS INTEGER)
         AS days_to_second_purchase
FROM r GROUP BY customer_id"""


# First and second purchase days.
SECOND_PURCHASE_FUNNEL_SQL = _funnel(CLEAN_RETAIL_LINES_SQL)
GROCERY_SECOND_PURCHASE_FUNNEL_SQL = _funnel(GROCERY_LINES_SQL)

# Repeat buyers against single-purchase customers.
SPLIT_REPEAT_BUYERS_SQL = f"""
SELECT customer_id, first_date, second_date IS NOT NULL AS converted, days_to_second_purchase
FROM ({SECOND_PURCHASE_FUNNEL_SQL}) f"""

# Second-purchase conversion figures.
FUNNEL_SUMMARY_SQL = f"""
WITH f AS ({SECOND_PURCHASE_FUNNEL_SQL})
SELECT count(*) AS customers, count(second_date) AS converted, count(*) - count(second_date) AS single_only,
  100.0 * count(second_date) / count(*) AS conversion_pct,
  CAST(median(days_to_second_purchase) AS DOUBLE) AS median_days,
  100.0 * count(*) FILTER (WHERE days_to_second_purchase <= 30) / nullif(count(second_date), 0) AS within_30_pct
FROM f"""

# Second-purchase conversion per segment.
FUNNEL_BY_SEGMENT_SQL = f"""
WITH f AS ({SECOND_PURCHASE_FUNNEL_SQL}), s AS ({RETAIL_SCORES_SQL})
SELECT s.segment, count(*) AS total, count(f.second_date) AS converted,
  CAST(median(f.days_to_second_purchase) AS DOUBLE) AS median_days,
  round_even(100.0 * count(f.second_date) / count(*), 1) AS pct_converted
FROM f LEFT JOIN s USING (customer_id) GROUP BY s.segment"""


def _mix() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, segment, monetary FROM ({_scores(lines)}) x{i}"
        for i, (name, lines) in enumerate(
            (("retail", CLEAN_RETAIL_LINES_SQL), ("grocery", GROCERY_LINES_SQL),
             ("subscription", SUBSCRIPTION_LINES_SQL)))
    )
    segs = ", ".join(f"('{s}')" for s in (
        "Champions", "Loyal Customers", "New Customers", "Potential Loyalists", "Promising", "Need Attention",
        "Cannot Lose Them", "At Risk", "Hibernating", "Lost"))
    return f"""
WITH a AS ({parts}),
grid AS (SELECT d.dataset, s.segment FROM (SELECT DISTINCT dataset FROM a) d, (VALUES {segs}) s(segment)),
g AS (SELECT dataset, segment, count(*) AS customers, sum(monetary) AS revenue FROM a GROUP BY ALL),
f AS (SELECT grid.dataset, grid.segment, coalesce(g.customers, 0) AS customers,
             coalesce(g.revenue, 0) AS revenue
      FROM grid LEFT JOIN g USING (dataset, segment))
SELECT dataset, segment, customers, CAST(revenue AS DOUBLE) AS revenue,
  100.0 * customers / sum(customers) OVER (PARTITION BY dataset) AS pct_customers,
  100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY dataset) AS DOUBLE) AS pct_revenue
FROM f"""


# Segment mix of the three data sets.
SEGMENT_MIX_BY_DATASET_SQL = _mix()

# Segment movement from before 2022-03-01 to the end of the data.
SEGMENT_MIGRATION_MATRIX_SQL = f"""
WITH c AS ({CLEAN_RETAIL_LINES_SQL}),
early AS ({_scores("SELECT * FROM c WHERE invoice_date < TIMESTAMP '2022-03-01 00:00:00'")}),
late AS ({_scores("SELECT * FROM c")})
SELECT early.segment AS from_segment, late.segment AS to_segment, count(*) AS customers
FROM late LEFT JOIN early USING (customer_id) GROUP BY ALL"""

# Month-1 and month-3 retention read off the curve by position.
RETENTION_HIGHLIGHTS_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (ORDER BY cohort_index) AS p FROM ({RETENTION_CURVE_SQL}) x),
agg AS (
  SELECT count(*) AS points,
    max(cohort_index) FILTER (WHERE p = 2) AS month1_index, max(retention_pct) FILTER (WHERE p = 2) AS month1_pct,
    max(cohort_index) FILTER (WHERE p = 4) AS month3_index, max(retention_pct) FILTER (WHERE p = 4) AS month3_pct
  FROM c)
SELECT CAST(month1_index AS INTEGER) AS month1_index, month1_pct, CAST(month3_index AS INTEGER) AS month3_index,
       coalesce(month3_pct, 0.0) AS month3_pct, month1_pct > 30 AS strong
FROM agg WHERE points >= 2"""


def _scored_all() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, * FROM ({_scores(lines)}) x{i}"
        for i, (name, lines) in enumerate(
            (("retail", CLEAN_RETAIL_LINES_SQL), ("grocery", GROCERY_LINES_SQL),
             ("subscription", SUBSCRIPTION_LINES_SQL)))
    )
    return parts


# Customers in the chosen segments of every export request.
EXPORT_ROWS_SQL = f"""
WITH s AS ({_scored_all()}),
wanted AS (SELECT DISTINCT request_id, dataset, unnest(segments) AS segment
           FROM dashboard_requests WHERE request_kind = 'export')
SELECT w.request_id, s.customer_id, s.segment, s.recency, s.frequency,
       round_even(CAST(s.monetary AS DOUBLE), 2) AS total_spend, s.r_score, s.f_score, s.m_score, s.rfm_score,
       s.monetary
FROM wanted w JOIN s ON s.dataset = w.dataset AND s.segment = w.segment"""

TARGETING_EXPORT_RUN_SQL = f"""
SELECT request_id, customer_id, segment, recency, frequency, total_spend, r_score, f_score, m_score, rfm_score
FROM ({EXPORT_ROWS_SQL}) e"""

# Per export request with segments: exported customers, segments requested, combined spend.
TARGETING_SUMMARY_SQL = f"""
WITH e AS ({EXPORT_ROWS_SQL}),
per AS (SELECT request_id, count(*) AS n, sum(total_spend) AS spend FROM e GROUP BY request_id)
SELECT r.request_id, coalesce(per.n, 0) AS exported, CAST(len(r.segments) AS INTEGER) AS segments_requested,
       coalesce(per.spend, 0.0) AS combined_spend
FROM dashboard_requests r LEFT JOIN per USING (request_id)
WHERE r.request_kind = 'export' AND len(r.segments) > 0"""

# Exported customers per request and segment.
TARGETING_BREAKDOWN_SQL = f"""
SELECT request_id, segment, count(*) AS customers FROM ({EXPORT_ROWS_SQL}) e GROUP BY ALL"""

# The 20 highest spenders of each export request.
TARGETING_PREVIEW_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY monetary DESC, customer_id) AS position
           FROM ({EXPORT_ROWS_SQL}) x)
SELECT CAST(position AS INTEGER) AS position, request_id, customer_id, segment, recency, frequency, total_spend,
       r_score, f_score, m_score, rfm_score
FROM e WHERE position <= 20"""

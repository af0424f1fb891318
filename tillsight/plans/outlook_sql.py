"""Expected-result SQL (DuckDB dialect) for jobs on what customers do next, what they return and what they buy together."""

from tillsight.plans.retail_sql import (
    CLEAN_RETAIL_LINES_SQL, GROCERY_LINES_SQL, RETAIL_SCORES_SQL, SUBSCRIPTION_LINES_SQL, TAGGED_RETAIL_LINES_SQL,
    _SCORE, _SEGMENT, _scores, _TS,
)

_PLAYBOOK = """(VALUES ('Champions', 'Loyal Customers', 90), ('Loyal Customers', 'Need Attention', 60), ('New Customers', 'Promising', 30),
  ('Potential Loyalists', 'Promising', 45), ('Promising', 'Hibernating', 60), ('Need Attention', 'At Risk', 30),
  ('Cannot Lose Them', 'Lost', 60), ('At Risk', 'Lost', 30), ('Hibernating', 'Lost', 90)) p(segment, next_segment, days_to_act)"""

# Expected spend of every retail customer over the next year.
CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH c AS ({CLEAN_RETAIL_LINES_SQL}),
s AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM c),
l AS (SELECT c.* FROM c, s WHERE invoice_date >= snapshot - INTERVAL 365 DAY),
p AS (SELECT c.* FROM c, s WHERE invoice_date >= snapshot - INTERVAL 730 DAY AND invoice_date < snapshot - INTERVAL 365 DAY),
ls AS ({_scores("SELECT * FROM l")}), ps AS ({_scores("SELECT * FROM p")}),
rate AS (SELECT ps.r_score, ps.f_score, avg(coalesce(ls.frequency, 0) / ps.frequency) AS kept
         FROM ps LEFT JOIN ls USING (customer_id) WHERE ps.frequency > 0 GROUP BY ALL),
spend AS (SELECT customer_id, CAST(sum(revenue) AS DOUBLE) AS spend FROM l WHERE invoice IS NOT NULL GROUP BY 1)
SELECT e.customer_id, coalesce(ls.frequency, 0) AS frequency, ls.recency, ls.r_score, ls.f_score,
       CASE WHEN ls.frequency > 0 THEN spend / ls.frequency END AS avg_order_value,
       CASE WHEN coalesce(ls.frequency, 0) = 0 THEN 0 ELSE spend * kept END AS expected_spend
FROM (SELECT DISTINCT customer_id FROM c) e LEFT JOIN ls USING (customer_id) LEFT JOIN spend USING (customer_id)
LEFT JOIN rate ON rate.r_score = ls.r_score AND rate.f_score = ls.f_score"""


def _drift(days: int) -> str:
    return f"""
SELECT p.segment, count(*) AS customers, count(*) FILTER (latest < cut) AS inactive,
       count(*) FILTER (latest < cut AND now.segment = p.segment) AS stayed,
       count(*) FILTER (latest < cut AND now.segment = p.next_segment) AS drifted
FROM ({_scores(f"SELECT c.* FROM c, s WHERE invoice_date < snapshot - INTERVAL {days} DAY")}) early
JOIN {_PLAYBOOK} ON early.segment = p.segment AND p.days_to_act = {days}
JOIN (SELECT customer_id, segment, last_purchase AS latest FROM late) now USING (customer_id)
CROSS JOIN (SELECT snapshot - INTERVAL {days} DAY AS cut FROM s) GROUP BY 1"""


# Customers who moved to the segment that the playbook predicts.
SEGMENT_DRIFT_CHECK_SQL = f"""
WITH c AS ({CLEAN_RETAIL_LINES_SQL}), s AS (SELECT max(invoice_date) + INTERVAL 1 DAY AS snapshot FROM c),
late AS ({_scores("SELECT * FROM c")}), found AS ({" UNION ALL ".join(_drift(days) for days in (30, 45, 60, 90))})
SELECT p.segment, next_segment, days_to_act, coalesce(customers, 0) AS customers, coalesce(inactive, 0) AS inactive,
       coalesce(stayed, 0) AS stayed, coalesce(drifted, 0) AS drifted, 100 * drifted / nullif(inactive, 0) AS drifted_pct
FROM {_PLAYBOOK} LEFT JOIN found USING (segment)"""

# Lapsed valuable customers in the order to contact them; the products are joined by commas.
WIN_BACK_LIST_SQL = f"""
WITH r AS ({RETAIL_SCORES_SQL}), c AS ({CLEAN_RETAIL_LINES_SQL}),
goods AS (SELECT c.customer_id, string_agg(DISTINCT stock_code, ',' ORDER BY stock_code) AS products
          FROM c JOIN r ON c.customer_id = r.customer_id AND c.invoice_date = r.last_purchase
          WHERE stock_code NOT IN ('POST', 'SHIP', 'M', 'FEE') GROUP BY 1)
SELECT row_number() OVER (ORDER BY segment = 'At Risk', monetary DESC, customer_id) AS priority, customer_id, segment, recency,
       CAST(monetary AS DOUBLE) AS monetary,
       CAST((SELECT max(last_purchase) + INTERVAL 1 DAY FROM r) AS DATE) + CASE segment WHEN 'At Risk' THEN 30 ELSE 60 END AS act_by,
       coalesce(products, '') AS last_products
FROM r LEFT JOIN goods USING (customer_id) WHERE segment IN ('At Risk', 'Cannot Lose Them')"""

# Returned lines and the purchases that they take back.
TRACE_RETURNS_SQL = f"""
WITH c AS ({CLEAN_RETAIL_LINES_SQL}),
r AS (
  SELECT row_number() OVER () AS id, CAST(CAST(trunc(CAST(trim(customer_id) AS DECIMAL(38,6))) AS HUGEINT) AS VARCHAR) AS customer_id,
         invoice AS return_invoice, stock_code, {_TS} AS returned_at, -CAST(trim(quantity) AS DECIMAL(18,4)) AS quantity,
         -CAST(trim(quantity) AS DECIMAL(18,4)) * try_cast(trim(price) AS DECIMAL(18,4)) AS refund
  FROM ({TAGGED_RETAIL_LINES_SQL}) t
  WHERE starts_with(invoice, 'C') AND try_cast(trim(customer_id) AS DECIMAL(38,6)) IS NOT NULL AND {_TS} IS NOT NULL
    AND try_cast(trim(quantity) AS DECIMAL(18,4)) < 0),
bought AS (SELECT r.id, max(invoice_date) AS purchased_at, sum(c.quantity) AS units FROM r JOIN c
           ON c.customer_id = r.customer_id AND c.stock_code = r.stock_code AND invoice_date <= returned_at GROUP BY 1),
back AS (SELECT r.id, sum(x.quantity) AS units FROM r JOIN r x
         ON x.customer_id = r.customer_id AND x.stock_code = r.stock_code AND x.returned_at <= r.returned_at GROUP BY 1)
SELECT customer_id, return_invoice, stock_code, returned_at, quantity, refund, purchased_at,
       (SELECT min(invoice) FROM c WHERE c.customer_id = r.customer_id AND c.stock_code = r.stock_code AND invoice_date = purchased_at) AS purchase_invoice,
       (epoch_us(returned_at) - epoch_us(purchased_at)) // 86400000000 AS days_to_return, back.units > coalesce(bought.units, 0) AS over_returned
FROM r JOIN back USING (id) LEFT JOIN bought USING (id)"""

# Products bought together beyond chance.
BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT invoice, stock_code FROM ({CLEAN_RETAIL_LINES_SQL}) c
           WHERE invoice IS NOT NULL AND stock_code NOT IN ('POST', 'SHIP', 'M', 'FEE')),
t AS (SELECT count(DISTINCT invoice) AS n FROM i), k AS (SELECT stock_code, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.stock_code, b.stock_code AS companion, count(*) AS together FROM i a JOIN i b USING (invoice)
      WHERE a.stock_code <> b.stock_code GROUP BY ALL),
r AS (SELECT p.*, ka.n AS na, kb.n AS nb, t.n AS n,
        row_number() OVER (PARTITION BY p.stock_code ORDER BY together * t.n - ka.n * kb.n DESC, companion) AS position
      FROM p JOIN k ka ON ka.stock_code = p.stock_code JOIN k kb ON kb.stock_code = companion, t WHERE together * t.n > ka.n * kb.n)
SELECT stock_code, companion, position, together, 100 * together / na AS share_pct, together * n / (na * nb) AS lift FROM r WHERE position <= 5"""

# Yearly subscription revenue against the year before.
SUBSCRIPTION_REVENUE_BRIDGE_SQL = f"""
WITH l AS (SELECT *, date_trunc('month', invoice_date) AS m FROM ({SUBSCRIPTION_LINES_SQL}) x),
months AS (SELECT unnest(generate_series(min(m) + INTERVAL 23 MONTH, max(m), INTERVAL 1 MONTH)) AS month FROM l),
a AS (SELECT month, customer_id, sum(revenue) FILTER (m > month - INTERVAL 12 MONTH) AS now,
             sum(revenue) FILTER (m <= month - INTERVAL 12 MONTH) AS before
      FROM months JOIN l ON m <= month AND m > month - INTERVAL 24 MONTH GROUP BY ALL),
b AS (SELECT month, coalesce(sum(before), 0) AS previous_revenue, coalesce(sum(now) FILTER (before IS NULL), 0) AS new_revenue,
        coalesce(sum(now - before) FILTER (now > before), 0) AS expansion, coalesce(sum(before - now) FILTER (now < before), 0) AS contraction,
        coalesce(sum(before) FILTER (now IS NULL), 0) AS lost_revenue, coalesce(sum(now), 0) AS current_revenue
      FROM months LEFT JOIN a USING (month) GROUP BY 1)
SELECT *, 100 * CAST(current_revenue - new_revenue AS DOUBLE) / nullif(CAST(previous_revenue AS DOUBLE), 0) AS retained_pct FROM b"""

# What customers on exported targeting lists bought in the 30 days after the export.
CAMPAIGN_RESULTS_SQL = f"""
WITH l AS (
  SELECT 'retail' AS dataset, customer_id, invoice, invoice_date, revenue FROM ({CLEAN_RETAIL_LINES_SQL})
  UNION ALL SELECT 'grocery', customer_id, invoice, invoice_date, revenue FROM ({GROCERY_LINES_SQL})
  UNION ALL SELECT 'subscription', customer_id, invoice, invoice_date, revenue FROM ({SUBSCRIPTION_LINES_SQL})),
q AS (SELECT request_id, dataset, segments, CAST(requested_at AS TIMESTAMP) AS start, CAST(requested_at AS TIMESTAMP) + INTERVAL 30 DAY AS stop
      FROM dashboard_requests WHERE request_kind = 'export'),
m AS (SELECT request_id, customer_id, max(invoice_date) AS latest, count(DISTINCT invoice) AS frequency, sum(revenue) AS monetary
      FROM q JOIN l USING (dataset) WHERE invoice_date < start GROUP BY ALL),
d AS (SELECT *, (epoch_us(max(latest) OVER w) + 86400000000 - epoch_us(latest)) // 86400000000 AS recency, count(*) OVER w AS n
      FROM m WINDOW w AS (PARTITION BY request_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY recency DESC, customer_id) AS rr,
        row_number() OVER (PARTITION BY request_id ORDER BY frequency, customer_id) AS fr,
        row_number() OVER (PARTITION BY request_id ORDER BY monetary, customer_id) AS mr FROM d),
sc AS (SELECT request_id, customer_id, {_SCORE.format(k="rr")} AS r_score, {_SCORE.format(k="fr")} AS f_score,
         {_SCORE.format(k="mr")} AS m_score FROM k),
b AS (SELECT request_id, customer_id, sum(revenue) AS spend FROM q JOIN l USING (dataset)
      WHERE invoice_date >= start AND invoice_date < stop GROUP BY ALL),
o AS (SELECT request_id, {_SEGMENT} AS segment, count(*) AS listed, count(spend) AS bought, CAST(sum(spend) AS DOUBLE) AS revenue
      FROM sc LEFT JOIN b USING (request_id, customer_id) GROUP BY ALL),
e AS (SELECT request_id, unnest(list_distinct(segments)) AS segment,
             (SELECT max(invoice_date) FROM l WHERE l.dataset = q.dataset) >= stop AS known FROM q)
SELECT request_id, segment, coalesce(listed, 0) AS listed, CASE WHEN known THEN coalesce(bought, 0) END AS bought,
       CASE WHEN known THEN coalesce(revenue, 0) END AS revenue, CASE WHEN known AND listed > 0 THEN 100.0 * bought / listed END AS bought_pct
FROM e LEFT JOIN o USING (request_id, segment)"""

# The learned chance that a retail customer buys again within 90 days, from two points in time.
REPURCHASE_FORECAST_SQL = f"""
WITH c AS (SELECT customer_id, invoice_date AS bought_at FROM ({CLEAN_RETAIL_LINES_SQL})),
t AS (SELECT k, (SELECT max(bought_at) FROM c) + INTERVAL 1 DAY - INTERVAL 90 DAY * k AS t FROM range(0, 200) r(k)),
p AS (SELECT k, t, customer_id, min((epoch_us(t) - epoch_us(bought_at) - 1) // 86400000000) AS silence,
             count(DISTINCT (epoch_us(t) - epoch_us(bought_at) - 1) // 86400000000) AS active FROM t JOIN c ON bought_at < t GROUP BY ALL),
s AS (SELECT k, t, customer_id, length(bin(silence + 1)) AS q, length(bin(active)) AS a,
             EXISTS (SELECT 1 FROM c WHERE c.customer_id = p.customer_id AND bought_at >= t AND bought_at < t + INTERVAL 90 DAY) AS again FROM p),
f AS (SELECT * FROM range(0, 2) f(f) JOIN s ON k > f),
o AS (SELECT f, avg(again::INT) AS overall, max(q) AS longest FROM f GROUP BY 1),
oq AS (SELECT f, q, (sum(again::INT) + 10 * any_value(overall)) / (count(*) + 10) AS of_silence FROM f JOIN o USING (f) GROUP BY ALL),
oa AS (SELECT f, q, a, (sum(again::INT) + 10 * any_value(of_silence)) / (count(*) + 10) AS rate FROM f JOIN oq USING (f, q) GROUP BY ALL)
SELECT t AS as_of, customer_id, coalesce(rate, of_silence, overall) AS probability, CASE WHEN k = 1 THEN again END AS bought_again
FROM s LEFT JOIN o ON o.f = k LEFT JOIN oq ON oq.f = k AND oq.q = least(s.q, longest)
LEFT JOIN oa ON oa.f = k AND oa.q = least(s.q, longest) AND oa.a = s.a WHERE k < 2"""

"""Expected-result SQL (DuckDB dialect) stating what the report jobs return.

Each constant computes one report from the raw tables registered as views
under their own names (``raw_orders`` and so on).  The test suite runs them
on DuckDB and compares the rows with the Spark jobs of ``martlet.plans.reports``.
"""

from martlet.schemas import (FLAG_COLUMNS, GRAIN_KEYS, MART_SCHEMAS, PROFILE_KEYS, RAW_SCHEMAS,
                             TEXT_LIMITS)

# Order fact: payments and items reduced to order grain before the joins;
# whole-day measures truncate toward zero (DuckDB's date_sub does).
FACT_ORDERS_SQL = """
WITH pay AS (SELECT order_id, SUM(payment_value) AS total FROM raw_order_payments GROUP BY order_id),
its AS (SELECT order_id, COUNT(*) AS n FROM raw_order_items GROUP BY order_id),
o AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status,
         CAST(o.order_purchase_timestamp AS TIMESTAMP) AS ts,
         CAST(o.order_delivered_customer_date AS TIMESTAMP) AS dts,
         CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS ets,
         c.customer_city, c.customer_state, pay.total, its.n
  FROM raw_orders o
  LEFT JOIN raw_customers c ON o.customer_id = c.customer_id
  LEFT JOIN pay ON pay.order_id = o.order_id
  LEFT JOIN its ON its.order_id = o.order_id)
SELECT order_id, customer_id, customer_unique_id, order_status,
       ts AS order_purchase_ts, CAST(ts AS DATE) AS order_purchase_date,
       dts AS order_delivered_ts, ets AS order_estimated_ts, customer_city, customer_state,
       CAST(total AS DECIMAL(12,2)) AS payment_value_total, CAST(1 AS SMALLINT) AS orders_cnt,
       CAST(COALESCE(n, 0) AS INTEGER) AS items_cnt, CAST(total AS DECIMAL(12,2)) AS revenue_order,
       CAST(date_sub('day', ts, dts) AS INTEGER) AS delivered_days,
       CAST(date_sub('day', ets, dts) AS INTEGER) AS estimated_gap_days,
       CAST(dts <= ets AS SMALLINT) AS on_time_flag,
       CAST(CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END AS SMALLINT) AS is_canceled,
       CAST(CASE WHEN customer_unique_id IS NULL THEN NULL
                 WHEN ts = MIN(ts) OVER (PARTITION BY customer_unique_id) THEN 1 ELSE 0 END
            AS SMALLINT) AS is_new_customer
FROM o
"""

FACT_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       c.customer_unique_id, CAST(o.order_purchase_timestamp AS TIMESTAMP) AS order_purchase_ts,
       CAST(CAST(o.order_purchase_timestamp AS TIMESTAMP) AS DATE) AS order_date,
       o.order_status, c.customer_city, c.customer_state, p.product_category_name,
       t.product_category_name_english AS product_category_en, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm, i.price AS item_price,
       i.freight_value, CAST(i.price + i.freight_value AS DECIMAL(12,2)) AS item_gmv,
       CAST(1 AS SMALLINT) AS item_cnt
FROM raw_order_items i
LEFT JOIN raw_orders o ON o.order_id = i.order_id
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_category_translation t ON t.product_category_name = p.product_category_name
"""

DIM_DATE_SQL = """
WITH b AS (SELECT MIN(CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE)) AS lo,
                  MAX(CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE)) AS hi
           FROM raw_orders),
d AS (SELECT CAST(g.generate_series AS DATE) AS date_id
      FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g WHERE b.lo IS NOT NULL)
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(month(date_id) AS INTEGER) AS month_num, strftime(date_id, '%B') AS month_name,
       strftime(date_id, '%Y-%m') AS year_month, CAST(week(date_id) AS INTEGER) AS week_of_year,
       CAST(isodow(date_id) AS INTEGER) AS day_of_week, strftime(date_id, '%A') AS day_name,
       CAST(isodow(date_id) >= 6 AS SMALLINT) AS is_weekend,
       CAST(day(date_id) = 1 AS SMALLINT) AS is_month_start,
       CAST(date_id = last_day(date_id) AS SMALLINT) AS is_month_end
FROM d
"""

_F = f"WITH fact_orders AS ({FACT_ORDERS_SQL})"
_I = f"WITH fact_order_items AS ({FACT_ORDER_ITEMS_SQL})"
_FI = f"WITH fact_orders AS ({FACT_ORDERS_SQL}), fact_order_items AS ({FACT_ORDER_ITEMS_SQL})"

_KPIS = """CAST(SUM(revenue_order) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS orders,
       CAST(SUM(revenue_order) AS DOUBLE) / NULLIF(COUNT(*), 0) AS aov,
       CAST(SUM(is_canceled) AS DOUBLE) / NULLIF(COUNT(*), 0) AS cancel_rate,
       AVG(CAST(on_time_flag AS DOUBLE)) AS on_time_rate"""

MONTHLY_KPI_CARDS_SQL = f"""{_F}
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, {_KPIS}
FROM fact_orders GROUP BY 1"""

KPI_CARDS_TOTAL_SQL = f"""{_F} SELECT {_KPIS} FROM fact_orders"""

FULFILLED_KPIS_BY_MONTH_SQL = f"""{_F}
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, {_KPIS}
FROM fact_orders WHERE NOT COALESCE(order_status IN ('canceled', 'unavailable'), FALSE)
GROUP BY 1"""

STATE_DRILL_MONTHLY_KPIS_SQL = f"""{_F}
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, {_KPIS}
FROM fact_orders WHERE customer_state = 'SP' GROUP BY 1"""

TRAILING_WINDOW_KPIS_SQL = f"""{_F},
b AS (SELECT MAX(order_purchase_date) AS e FROM fact_orders)
SELECT CAST(b.e - INTERVAL 89 DAY AS DATE) AS start_date, b.e AS end_date, {_KPIS}
FROM fact_orders, b
WHERE order_purchase_date BETWEEN CAST(b.e - INTERVAL 89 DAY AS DATE) AND b.e
GROUP BY b.e"""

KPI_SELECT_BY_STATE_SQL = f"""{_F},
k AS (SELECT customer_state, {_KPIS} FROM fact_orders GROUP BY customer_state)
SELECT 'revenue' AS kpi, customer_state, CAST(revenue AS DOUBLE) AS value FROM k
UNION ALL SELECT 'orders', customer_state, CAST(orders AS DOUBLE) FROM k
UNION ALL SELECT 'aov', customer_state, aov FROM k
UNION ALL SELECT 'cancel_rate', customer_state, cancel_rate FROM k
UNION ALL SELECT 'on_time_rate', customer_state, on_time_rate FROM k"""

DELIVERY_TIME_BY_MONTH_SQL = f"""{_F}
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, COUNT(delivered_days) AS delivered_orders,
       AVG(CAST(delivered_days AS DOUBLE)) AS avg_delivered_days,
       AVG(CAST(estimated_gap_days AS DOUBLE)) AS avg_estimated_gap_days
FROM fact_orders GROUP BY 1"""

ITEM_CONTRIBUTION_BY_CATEGORY_MONTH_SQL = f"""{_I}
SELECT product_category_en, strftime(order_date, '%Y-%m') AS year_month,
       CAST(SUM(item_gmv) AS DECIMAL(22,2)) AS gmv, CAST(SUM(item_cnt) AS BIGINT) AS items
FROM fact_order_items GROUP BY 1, 2"""

KPIS_BY_DAY_OF_WEEK_SQL = f"""{_F}
SELECT CAST(isodow(order_purchase_date) AS INTEGER) AS day_of_week,
       strftime(order_purchase_date, '%A') AS day_name,
       CAST(isodow(order_purchase_date) >= 6 AS SMALLINT) AS is_weekend, {_KPIS}
FROM fact_orders GROUP BY 1, 2, 3"""

DAILY_KPI_SERIES_SQL = f"""{_F}, cal AS ({DIM_DATE_SQL}),
d AS (SELECT order_purchase_date AS date_id, COUNT(*) AS orders,
             SUM(revenue_order) AS revenue, SUM(is_canceled) AS canceled
      FROM fact_orders GROUP BY 1)
SELECT cal.date_id, COALESCE(d.orders, 0) AS orders,
       CAST(COALESCE(d.revenue, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(COALESCE(d.revenue, 0) AS DOUBLE) / NULLIF(d.orders, 0) AS aov,
       CAST(d.canceled AS DOUBLE) / NULLIF(d.orders, 0) AS cancel_rate
FROM cal LEFT JOIN d ON d.date_id = cal.date_id"""

ISO_WEEKLY_ORDERS_SQL = f"""{_F}
SELECT CAST(isoyear(order_purchase_date) AS INTEGER) AS iso_year,
       CAST(week(order_purchase_date) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', order_purchase_date) AS DATE) AS week_start, COUNT(*) AS orders,
       CAST(COALESCE(SUM(revenue_order), 0) AS DECIMAL(22,2)) AS revenue
FROM fact_orders WHERE order_purchase_date IS NOT NULL GROUP BY 1, 2, 3"""

_MONTHS = """months AS (
  SELECT CAST(g.generate_series AS DATE) AS month FROM
    (SELECT date_trunc('month', MIN(order_purchase_date)) AS lo,
            date_trunc('month', MAX(order_purchase_date)) AS hi FROM fact_orders) b,
    generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g WHERE b.lo IS NOT NULL),
per AS (SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS month, COUNT(*) AS orders,
               SUM(revenue_order) AS revenue FROM fact_orders
        WHERE order_purchase_date IS NOT NULL GROUP BY 1),
m AS (SELECT months.month, COALESCE(per.orders, 0) AS orders,
             CAST(COALESCE(per.revenue, 0) AS DECIMAL(22,2)) AS revenue
      FROM months LEFT JOIN per ON per.month = months.month)"""

MONTHLY_REVENUE_YOY_SQL = f"""{_F}, {_MONTHS}
SELECT m.month, m.revenue, p.revenue AS prior_revenue,
       CAST(m.revenue AS DOUBLE) / NULLIF(CAST(p.revenue AS DOUBLE), 0) - 1 AS growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)"""

ORDERS_AOV_TREND_SQL = f"""{_F}, {_MONTHS}
SELECT month, orders, CAST(revenue AS DOUBLE) / NULLIF(orders, 0) AS aov FROM m"""

REVENUE_DECOMPOSITION_SQL = f"""{_F}, {_MONTHS},
a AS (SELECT month, orders, revenue, CAST(revenue AS DOUBLE) / NULLIF(orders, 0) AS aov,
             LAG(orders) OVER (ORDER BY month) AS o0, LAG(revenue) OVER (ORDER BY month) AS r0,
             LAG(CAST(revenue AS DOUBLE) / NULLIF(orders, 0)) OVER (ORDER BY month) AS a0 FROM m)
SELECT month, orders, revenue, aov,
       CASE WHEN a0 IS NOT NULL AND aov IS NOT NULL THEN CAST(revenue - r0 AS DOUBLE) END AS revenue_change,
       CASE WHEN a0 IS NOT NULL AND aov IS NOT NULL THEN (orders - o0) * a0 END AS volume_effect,
       CASE WHEN a0 IS NOT NULL AND aov IS NOT NULL THEN (aov - a0) * orders END AS value_effect
FROM a"""

SEASONALITY_INDEX_SQL = f"""{_F}, {_MONTHS}
SELECT month(month) AS month_num, COUNT(*) AS months, AVG(CAST(revenue AS DOUBLE)) AS avg_revenue,
       AVG(CAST(revenue AS DOUBLE)) / NULLIF((SELECT AVG(CAST(revenue AS DOUBLE)) FROM m), 0) AS "index"
FROM m GROUP BY 1"""

REVENUE_BY_STATE_SQL = f"""{_F},
s AS (SELECT customer_state, CAST(COALESCE(SUM(revenue_order), 0) AS DECIMAL(22,2)) AS revenue,
             COUNT(*) AS orders FROM fact_orders GROUP BY 1)
SELECT customer_state, revenue, orders,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, customer_state ASC NULLS LAST) AS INTEGER) AS rank,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER () AS DOUBLE), 0) AS share,
       CAST(SUM(revenue) OVER (ORDER BY revenue DESC, customer_state ASC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / NULLIF(CAST(SUM(revenue) OVER () AS DOUBLE), 0) AS cumulative_share
FROM s"""

TOP_CATEGORIES_SQL = f"""{_I},
c AS (SELECT product_category_en, CAST(SUM(item_gmv) AS DECIMAL(22,2)) AS gmv, COUNT(*) AS items
      FROM fact_order_items GROUP BY 1),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY gmv DESC NULLS LAST,
                                        product_category_en ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT rank, product_category_en, gmv, items FROM r WHERE rank <= 5"""

CANCEL_RATE_ALERTS_SQL = f"""{_F}
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, COUNT(*) AS orders,
       CAST(SUM(is_canceled) AS DOUBLE) / COUNT(*) AS cancel_rate,
       CAST(COUNT(*) FILTER (WHERE on_time_flag = 0) AS DOUBLE) / NULLIF(COUNT(on_time_flag), 0) AS late_rate,
       CAST(SUM(is_canceled) AS DOUBLE) / COUNT(*) > 0.01 AS alert
FROM fact_orders GROUP BY 1"""

NEW_VS_RETURNING_SQL = f"""{_F}
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month,
       CASE WHEN is_new_customer = 1 THEN 'new' WHEN is_new_customer = 0 THEN 'returning'
            ELSE 'unknown' END AS customer_type,
       COUNT(*) AS orders, CAST(COALESCE(SUM(revenue_order), 0) AS DECIMAL(22,2)) AS revenue
FROM fact_orders GROUP BY 1, 2"""

FULFILLMENT_FUNNEL_SQL = """
WITH s AS (SELECT order_status,
             CASE WHEN order_status = 'created' THEN 1
                  WHEN order_status IN ('approved', 'invoiced', 'processing') THEN 2
                  WHEN order_status = 'shipped' THEN 3 WHEN order_status = 'delivered' THEN 4
                  ELSE 1 END AS stage FROM raw_orders),
st AS (SELECT * FROM (VALUES (1, 'purchased'), (2, 'approved'), (3, 'shipped'), (4, 'delivered'))
       v(stage, stage_name)),
c AS (SELECT st.stage, st.stage_name, (SELECT COUNT(*) FROM s WHERE s.stage >= st.stage) AS orders,
             CASE WHEN st.stage = 1 THEN (SELECT COUNT(*) FROM s WHERE stage = 1
                                          AND order_status = 'canceled') ELSE 0 END AS canceled,
             CASE WHEN st.stage = 1 THEN (SELECT COUNT(*) FROM s WHERE stage = 1
                                          AND order_status = 'unavailable') ELSE 0 END AS unavailable
      FROM st)
SELECT stage, stage_name, orders,
       CAST(orders AS DOUBLE) / NULLIF(LAG(orders) OVER (ORDER BY stage), 0) AS conversion,
       canceled, unavailable FROM c"""

DELIVERY_DAYS_HISTOGRAM_SQL = f"""{_F}
SELECT CAST(delivered_days AS INTEGER) AS bucket_start, COUNT(*) AS orders,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM fact_orders WHERE delivered_days IS NOT NULL GROUP BY 1"""

ON_TIME_BY_STATE_SQL = f"""{_F}
SELECT customer_state, COUNT(*) AS orders, COUNT(on_time_flag) AS rated_orders,
       AVG(CAST(on_time_flag AS DOUBLE)) AS on_time_rate FROM fact_orders GROUP BY 1"""

ON_TIME_BY_CATEGORY_SQL = f"""{_FI},
b AS (SELECT DISTINCT order_id, product_category_en FROM fact_order_items)
SELECT b.product_category_en, COUNT(*) AS orders, COUNT(f.on_time_flag) AS rated_orders,
       AVG(CAST(f.on_time_flag AS DOUBLE)) AS on_time_rate
FROM b JOIN fact_orders f ON f.order_id = b.order_id GROUP BY 1"""

CANCEL_RATE_BY_DELAY_SQL = f"""{_F}
SELECT CASE WHEN estimated_gap_days IS NULL THEN 'unknown' WHEN estimated_gap_days < 0 THEN 'early'
            WHEN estimated_gap_days <= 3 THEN '0-3' WHEN estimated_gap_days <= 7 THEN '4-7'
            WHEN estimated_gap_days <= 14 THEN '8-14' ELSE '14+' END AS bucket,
       COUNT(*) AS orders, CAST(SUM(is_canceled) AS BIGINT) AS canceled,
       CAST(SUM(is_canceled) AS DOUBLE) / COUNT(*) AS cancel_rate
FROM fact_orders GROUP BY 1"""

_PARETO = """SELECT {m}, CAST(ROW_NUMBER() OVER w AS {rt}) AS rank, gmv,
       CAST(gmv AS DOUBLE) / NULLIF(CAST(SUM(gmv) OVER () AS DOUBLE), 0) AS share,
       CAST(SUM(gmv) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / NULLIF(CAST(SUM(gmv) OVER () AS DOUBLE), 0) AS cumulative_share,
       CAST(COALESCE(SUM(gmv) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
         / NULLIF(CAST(SUM(gmv) OVER () AS DOUBLE), 0) < 0.8 AS in_head
FROM c WINDOW w AS (ORDER BY gmv DESC, {m} ASC NULLS LAST)"""

GMV_PARETO_BY_CATEGORY_SQL = f"""{_I},
c AS (SELECT product_category_en, CAST(COALESCE(SUM(item_gmv), 0) AS DECIMAL(22,2)) AS gmv
      FROM fact_order_items GROUP BY 1)
""" + _PARETO.format(m="product_category_en", rt="INTEGER")

GMV_PARETO_BY_PRODUCT_SQL = f"""{_I},
c AS (SELECT product_id, CAST(COALESCE(SUM(item_gmv), 0) AS DECIMAL(22,2)) AS gmv
      FROM fact_order_items GROUP BY 1)
""" + _PARETO.format(m="product_id", rt="BIGINT")

_YEAR = """y AS (SELECT CASE WHEN month(MAX(order_date)) = 12 AND day(MAX(order_date)) = 31
                           THEN year(MAX(order_date)) ELSE year(MAX(order_date)) - 1 END AS yr
               FROM fact_order_items)"""

GROWTH_SIZE_MATRIX_SQL = f"""{_I}, {_YEAR},
c AS (SELECT product_category_en, y.yr,
             CAST(COALESCE(SUM(item_gmv) FILTER (WHERE year(order_date) = y.yr), 0) AS DECIMAL(22,2)) AS gmv,
             CAST(COALESCE(SUM(item_gmv) FILTER (WHERE year(order_date) = y.yr - 1), 0) AS DECIMAL(22,2)) AS prior_gmv
      FROM fact_order_items, y WHERE year(order_date) IN (y.yr, y.yr - 1) GROUP BY 1, 2)
SELECT product_category_en, CAST(yr AS INTEGER) AS year, gmv, prior_gmv,
       CAST(gmv AS DOUBLE) / NULLIF(CAST(SUM(gmv) OVER () AS DOUBLE), 0) AS share,
       CAST(gmv AS DOUBLE) / NULLIF(CAST(prior_gmv AS DOUBLE), 0) - 1 AS growth
FROM c"""

PORTFOLIO_ACTIONS_SQL = f"""WITH g AS ({GROWTH_SIZE_MATRIX_SQL}),
md AS (SELECT quantile_cont(share, 0.5) AS ms, quantile_cont(growth, 0.5) AS mg FROM g)
SELECT g.*, g.share >= md.ms AS high_share,
       CASE WHEN g.growth IS NOT NULL THEN g.growth >= md.mg END AS high_growth,
       CASE WHEN g.growth IS NULL THEN NULL
            WHEN g.share >= md.ms AND g.growth >= md.mg THEN 'Invest'
            WHEN g.growth >= md.mg THEN 'Maintain' WHEN g.share >= md.ms THEN 'Fix'
            ELSE 'Exit' END AS action
FROM g, md"""

_PRODUCTS = """p AS (SELECT {by} product_id, CAST(COALESCE(SUM(item_gmv), 0) AS DECIMAL(22,2)) AS gmv,
             COUNT(*) AS items FROM fact_order_items GROUP BY {by} product_id)"""

TOP_BOTTOM_PRODUCTS_SQL = f"""{_I}, {_PRODUCTS.format(by="")},
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY gmv DESC, product_id) AS INTEGER) AS t,
             CAST(ROW_NUMBER() OVER (ORDER BY gmv ASC, product_id) AS INTEGER) AS b FROM p)
SELECT 'top' AS direction, t AS rank, product_id, gmv, items FROM r WHERE t <= 5
UNION ALL SELECT 'bottom', b, product_id, gmv, items FROM r WHERE b <= 5"""

TOP_BOTTOM_PRODUCTS_PER_CATEGORY_SQL = f"""{_I}, {_PRODUCTS.format(by="product_category_en,")},
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_category_en
                                        ORDER BY gmv DESC, product_id) AS INTEGER) AS t,
             CAST(ROW_NUMBER() OVER (PARTITION BY product_category_en
                                     ORDER BY gmv ASC, product_id) AS INTEGER) AS b FROM p)
SELECT product_category_en, 'top' AS direction, t AS rank, product_id, gmv, items FROM r WHERE t <= 5
UNION ALL SELECT product_category_en, 'bottom', b, product_id, gmv, items FROM r WHERE b <= 5"""

PRICE_BANDS_SQL = f"""{_I},
b AS (SELECT CASE WHEN item_price >= 1000 THEN 1000 WHEN item_price >= 500 THEN 500
                  WHEN item_price >= 200 THEN 200 WHEN item_price >= 100 THEN 100
                  WHEN item_price >= 50 THEN 50 WHEN item_price >= 0 THEN 0 END AS band_start,
             item_gmv FROM fact_order_items)
SELECT CASE band_start WHEN 0 THEN '[0,50)' WHEN 50 THEN '[50,100)' WHEN 100 THEN '[100,200)'
            WHEN 200 THEN '[200,500)' WHEN 500 THEN '[500,1000)' ELSE '[1000,inf)' END AS band,
       CAST(band_start AS INTEGER) AS band_start, COUNT(*) AS items,
       CAST(COALESCE(SUM(item_gmv), 0) AS DECIMAL(22,2)) AS gmv,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS item_share
FROM b WHERE band_start IS NOT NULL GROUP BY band_start"""

CANCELLATION_LOSS_SQL = f"""{_F}
SELECT 0.1 AS reduction, CAST(SUM(is_canceled) AS BIGINT) AS canceled_orders,
       CAST(COALESCE(SUM(revenue_order) FILTER (WHERE is_canceled = 1), 0) AS DECIMAL(22,2)) AS canceled_revenue,
       CAST(COALESCE(SUM(revenue_order), 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(COALESCE(SUM(revenue_order) FILTER (WHERE is_canceled = 1), 0) AS DOUBLE)
         / NULLIF(CAST(COALESCE(SUM(revenue_order), 0) AS DOUBLE), 0) AS canceled_share,
       CAST(COALESCE(SUM(revenue_order) FILTER (WHERE is_canceled = 1), 0) AS DOUBLE) * 0.1 AS recoverable
FROM fact_orders"""

# RFM: cut points are discrete percentiles defined by cumulative counts
# (smallest value with at least k/5 of the people at or below it).
RFM_SCORES_SQL = f"""{_F},
as_of_day AS (SELECT MAX(order_purchase_date) + 1 AS d FROM fact_orders),
p AS (SELECT customer_unique_id,
             CAST((SELECT d FROM as_of_day) - MAX(order_purchase_date) AS INTEGER) AS recency_days,
             COUNT(*) AS frequency,
             CAST(SUM(COALESCE(revenue_order, 0)) AS DECIMAL(22,2)) AS monetary
      FROM fact_orders WHERE customer_unique_id IS NOT NULL GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM p),
rc AS (SELECT recency_days AS v, SUM(COUNT(*)) OVER (ORDER BY recency_days) AS cum FROM p GROUP BY 1),
fc AS (SELECT frequency AS v, SUM(COUNT(*)) OVER (ORDER BY frequency) AS cum FROM p GROUP BY 1),
mc AS (SELECT monetary AS v, SUM(COUNT(*)) OVER (ORDER BY monetary) AS cum FROM p GROUP BY 1),
k AS (SELECT * FROM (VALUES (1), (2), (3), (4)) t(k)),
rcut AS (SELECT k, (SELECT MIN(v) FROM rc WHERE cum * 5 >= k * (SELECT n FROM n)) AS c FROM k),
fcut AS (SELECT k, (SELECT MIN(v) FROM fc WHERE cum * 5 >= k * (SELECT n FROM n)) AS c FROM k),
mcut AS (SELECT k, (SELECT MIN(v) FROM mc WHERE cum * 5 >= k * (SELECT n FROM n)) AS c FROM k),
s AS (SELECT p.*,
        CAST(6 - (1 + (SELECT COUNT(*) FROM rcut WHERE c < p.recency_days)) AS INTEGER) AS r_score,
        CAST(1 + (SELECT COUNT(*) FROM fcut WHERE c < p.frequency) AS INTEGER) AS f_score,
        CAST(1 + (SELECT COUNT(*) FROM mcut WHERE c < p.monetary) AS INTEGER) AS m_score
      FROM p)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
               WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
               WHEN r_score >= 4 THEN 'New'
               WHEN r_score <= 2 AND (f_score >= 3 OR m_score >= 4) THEN 'At Risk'
               WHEN r_score <= 2 THEN 'Lost' ELSE 'Regular' END AS segment
FROM s"""

RFM_SEGMENT_SHARE_SQL = f"""WITH r AS ({RFM_SCORES_SQL})
SELECT segment, COUNT(*) AS people, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS people_share,
       CAST(SUM(monetary) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(monetary) AS DOUBLE) / NULLIF(CAST(SUM(SUM(monetary)) OVER () AS DOUBLE), 0) AS revenue_share
FROM r GROUP BY 1"""

RFM_SEGMENT_KPIS_SQL = f"""WITH r AS ({RFM_SCORES_SQL})
SELECT segment, COUNT(*) AS people, CAST(SUM(monetary) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(frequency) AS BIGINT) AS orders,
       CAST(SUM(monetary) AS DOUBLE) / NULLIF(SUM(frequency), 0) AS aov,
       CAST(SUM(frequency) AS DOUBLE) / COUNT(*) AS orders_per_customer,
       AVG(CAST(recency_days AS DOUBLE)) AS mean_recency_days
FROM r GROUP BY 1"""

AT_RISK_RECALL_SQL = f"""WITH r AS ({RFM_SCORES_SQL})
SELECT 0.05 AS rate, COUNT(*) FILTER (WHERE segment = 'At Risk') AS people,
       CAST(SUM(monetary) FILTER (WHERE segment = 'At Risk') AS DOUBLE)
         / NULLIF(SUM(frequency) FILTER (WHERE segment = 'At Risk'), 0) AS aov,
       0.05 * COUNT(*) FILTER (WHERE segment = 'At Risk')
         * (CAST(SUM(monetary) FILTER (WHERE segment = 'At Risk') AS DOUBLE)
            / NULLIF(SUM(frequency) FILTER (WHERE segment = 'At Risk'), 0)) AS recall_value
FROM r"""

SEGMENT_TOP_STATES_SQL = f"""WITH r AS ({RFM_SCORES_SQL}), fo AS ({FACT_ORDERS_SQL}),
g AS (SELECT r.segment, fo.customer_state,
             CAST(COALESCE(SUM(fo.revenue_order), 0) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS orders
      FROM fo JOIN r ON r.customer_unique_id = fo.customer_unique_id GROUP BY 1, 2),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY segment
                 ORDER BY revenue DESC, customer_state ASC NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT segment, rank, customer_state, revenue, orders FROM k WHERE rank <= 3"""

SEGMENT_TOP_CATEGORIES_SQL = f"""WITH r AS ({RFM_SCORES_SQL}), fi AS ({FACT_ORDER_ITEMS_SQL}),
g AS (SELECT r.segment, fi.product_category_en, CAST(SUM(fi.item_gmv) AS DECIMAL(22,2)) AS gmv,
             COUNT(*) AS items
      FROM fi JOIN r ON r.customer_unique_id = fi.customer_unique_id GROUP BY 1, 2),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY segment
                 ORDER BY gmv DESC NULLS LAST, product_category_en ASC NULLS LAST) AS INTEGER) AS rank
      FROM g)
SELECT segment, rank, product_category_en, gmv, items FROM k WHERE rank <= 3"""

ORDER_ITEM_MATCH_INDICATOR_SQL = """
WITH t AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)
                       THEN 'both' ELSE 'left_only' END AS tag FROM raw_orders o)
SELECT tag, COUNT(*) AS orders, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM t GROUP BY 1"""

CUSTOMER_IDENTITY_COUNTS_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT customer_id) AS customer_ids,
       COUNT(DISTINCT customer_unique_id) AS people,
       COUNT(*) FILTER (WHERE customer_unique_id IS NULL) AS null_people,
       CAST(COUNT(DISTINCT customer_id) FILTER (WHERE customer_unique_id IS NOT NULL) AS DOUBLE)
         / NULLIF(COUNT(DISTINCT customer_unique_id), 0) AS ids_per_person
FROM raw_customers"""

ORDER_STATUS_SHARES_SQL = """
SELECT order_status, COUNT(*) AS orders, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM raw_orders WHERE order_status IS NOT NULL GROUP BY 1"""

PAYMENT_FANOUT_SQL = """
WITH g AS (SELECT order_id, COUNT(*) AS n FROM raw_order_payments GROUP BY 1)
SELECT COUNT(order_id) AS paid_orders, CAST(SUM(n) AS BIGINT) AS payment_rows,
       CAST(SUM(n) AS DOUBLE) / NULLIF(COUNT(order_id), 0) AS mean_rows_per_order,
       MAX(n) FILTER (WHERE order_id IS NOT NULL) AS max_rows_per_order,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) AS multi_payment_orders
FROM g"""

UNTRANSLATED_CATEGORY_LIST_SQL = """
WITH u AS (SELECT p.product_id, p.product_category_name FROM raw_products p
           WHERE NOT EXISTS (SELECT 1 FROM raw_category_translation t
                             WHERE t.product_category_name = p.product_category_name))
SELECT u.product_category_name, COUNT(DISTINCT u.product_id) AS products,
       (SELECT COUNT(*) FROM raw_order_items i JOIN u u2 ON u2.product_id = i.product_id
        WHERE u2.product_category_name IS NOT DISTINCT FROM u.product_category_name) AS items
FROM u GROUP BY 1"""

ORPHAN_ITEM_ROWS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id) AS missing_order,
       NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id) AS missing_product
FROM raw_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)
   OR NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)"""

ITEM_JOIN_COVERAGE_SQL = f"""{_I}
SELECT (SELECT COUNT(*) FROM raw_order_items) AS items_total,
       (SELECT COUNT(*) FROM raw_order_items i
        WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)) AS missing_order,
       (SELECT COUNT(*) FROM raw_order_items i
        WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)) AS missing_product,
       (SELECT COUNT(*) FROM fact_order_items WHERE product_category_en IS NULL) AS missing_translation"""

_WELL_FORMED = """regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                  AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""


def _malformed(table: str, col: str) -> str:
    ok = _WELL_FORMED.format(c=col)
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT({col}) AS present, "
            f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND NOT COALESCE({ok}, FALSE)) AS malformed "
            f"FROM {table}")


MALFORMED_TIMESTAMPS_SQL = "\nUNION ALL\n".join(
    _malformed(t, c) for t, cols in (
        ("raw_orders", ("order_purchase_timestamp", "order_approved_at",
                        "order_delivered_carrier_date", "order_delivered_customer_date",
                        "order_estimated_delivery_date")),
        ("raw_order_items", ("shipping_limit_date",)),
        ("raw_reviews", ("review_creation_date", "review_answer_timestamp"))) for c in cols)

FACT_GATE_REPORT_SQL = f"""{_FI}
SELECT 'fact_orders' AS table_name, 'duplicate_order_id' AS check_name,
       (SELECT COUNT(*) - COUNT(DISTINCT order_id) FROM fact_orders) AS violations,
       (SELECT COUNT(*) - COUNT(DISTINCT order_id) FROM fact_orders) = 0 AS passed
UNION ALL
SELECT 'fact_order_items', 'duplicate_item_key',
       (SELECT COUNT(*) - COUNT(DISTINCT (order_id, order_item_id)) FROM fact_order_items),
       (SELECT COUNT(*) - COUNT(DISTINCT (order_id, order_item_id)) FROM fact_order_items) = 0
UNION ALL
SELECT 'fact_order_items', 'negative_gmv', (SELECT COUNT(*) FROM fact_order_items WHERE item_gmv < 0),
       (SELECT COUNT(*) FROM fact_order_items WHERE item_gmv < 0) = 0
UNION ALL
SELECT 'fact_order_items', 'null_gmv', (SELECT COUNT(*) FROM fact_order_items WHERE item_gmv IS NULL),
       TRUE"""

# Drivers and draggers between the latest complete month and the month before.
_DELTA = """m AS (SELECT CASE WHEN MAX({d}) = last_day(MAX({d})) THEN date_trunc('month', MAX({d}))
                         ELSE date_trunc('month', MAX({d})) - INTERVAL 1 MONTH END AS cur FROM {t}),
ym AS (SELECT strftime(cur, '%Y-%m') AS cur, strftime(cur - INTERVAL 1 MONTH, '%Y-%m') AS pri FROM m),
g AS (SELECT {member} AS member,
             CAST(COALESCE(SUM({x}) FILTER (WHERE strftime({d}, '%Y-%m') = ym.cur), 0) AS DECIMAL(22,2)) AS cur_v,
             CAST(COALESCE(SUM({x}) FILTER (WHERE strftime({d}, '%Y-%m') = ym.pri), 0) AS DECIMAL(22,2)) AS pri_v
      FROM {t}, ym WHERE strftime({d}, '%Y-%m') IN (ym.cur, ym.pri) GROUP BY 1),
r AS (SELECT *, CAST(cur_v - pri_v AS DECIMAL(22,2)) AS delta,
             CAST(cur_v AS DOUBLE) / NULLIF(CAST(SUM(cur_v) OVER () AS DOUBLE), 0) AS share FROM g),
k AS (SELECT 'driver' AS direction,
             CAST(ROW_NUMBER() OVER (ORDER BY delta DESC, member ASC NULLS LAST) AS INTEGER) AS rank, *
      FROM r WHERE delta > 0
      UNION ALL
      SELECT 'dragger', CAST(ROW_NUMBER() OVER (ORDER BY delta ASC, member ASC NULLS LAST) AS INTEGER), *
      FROM r WHERE delta < 0)
SELECT direction, rank, member, cur_v AS current, pri_v AS prior, delta, share FROM k WHERE rank <= 5"""

CONTRIBUTION_DELTA_BY_STATE_SQL = f"""{_F},
""" + _DELTA.format(d="order_purchase_date", t="fact_orders", member="customer_state", x="revenue_order")

CONTRIBUTION_DELTA_BY_CATEGORY_SQL = f"""{_I},
""" + _DELTA.format(d="order_date", t="fact_order_items", member="product_category_en", x="item_gmv")

CONTRIBUTION_DELTA_BY_SELLER_SQL = f"""{_I},
""" + _DELTA.format(d="order_date", t="fact_order_items", member="seller_id", x="item_gmv")

# Every report above, by the name of its job in martlet.plans.reports.
COHORT_RETENTION_SQL = f"""{_F},
f AS (SELECT customer_unique_id AS person, date_trunc('month', order_purchase_date) AS month, revenue_order,
             MIN(date_trunc('month', order_purchase_date)) OVER (PARTITION BY customer_unique_id) AS cohort
      FROM fact_orders WHERE customer_unique_id IS NOT NULL AND order_purchase_date IS NOT NULL),
s AS (SELECT cohort, COUNT(DISTINCT person) AS n FROM f GROUP BY 1),
g AS (SELECT s.cohort, s.n, m.generate_series AS month
      FROM s, generate_series(s.cohort, (SELECT MAX(month) FROM f), INTERVAL 1 MONTH) m)
SELECT CAST(g.cohort AS DATE) AS cohort, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
       g.n AS cohort_size, COUNT(DISTINCT f.person) AS buyers, COUNT(DISTINCT f.person) / CAST(g.n AS DOUBLE) AS retention,
       CAST(COALESCE(SUM(f.revenue_order), 0) AS DECIMAL(22,2)) AS revenue
FROM g LEFT JOIN f ON f.cohort = g.cohort AND f.month = g.month GROUP BY g.cohort, g.month, g.n"""

SELLER_SCORECARD_SQL = f"""{_FI},
ids AS (SELECT seller_id FROM raw_sellers UNION SELECT seller_id FROM raw_order_items),
i AS (SELECT seller_id, COUNT(*) AS items, SUM(item_gmv) AS gmv FROM fact_order_items GROUP BY 1),
b AS (SELECT DISTINCT i.seller_id, o.order_id, o.is_canceled, o.on_time_flag
      FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id),
o AS (SELECT seller_id, COUNT(*) AS orders, AVG(CAST(is_canceled AS DOUBLE)) AS cancel_rate,
             AVG(CAST(on_time_flag AS DOUBLE)) AS on_time_rate FROM b GROUP BY 1),
r AS (SELECT b.seller_id, COUNT(*) AS reviews, AVG(CAST(v.review_score AS DOUBLE)) AS review_score
      FROM b JOIN (SELECT DISTINCT review_id, order_id, review_score FROM raw_reviews) v ON v.order_id = b.order_id
      GROUP BY 1)
SELECT ids.seller_id, s.seller_state, COALESCE(i.items, 0) AS items,
       CAST(COALESCE(i.gmv, 0) AS DECIMAL(22,2)) AS gmv, COALESCE(o.orders, 0) AS orders, o.cancel_rate,
       o.on_time_rate, COALESCE(r.reviews, 0) AS reviews, r.review_score
FROM ids LEFT JOIN raw_sellers s USING (seller_id) LEFT JOIN i USING (seller_id)
LEFT JOIN o USING (seller_id) LEFT JOIN r USING (seller_id)"""

RECONCILE_PAYMENTS_WITH_GMV_SQL = f"""{_FI},
g AS (SELECT order_id, CAST(SUM(item_gmv) AS DECIMAL(22,2)) AS gmv FROM fact_order_items GROUP BY 1)
SELECT o.order_id, o.payment_value_total, g.gmv,
       CAST(COALESCE(o.payment_value_total, 0) - COALESCE(g.gmv, 0) AS DECIMAL(22,2)) AS difference,
       CASE WHEN o.payment_value_total IS NULL THEN 'no_payment' WHEN g.gmv IS NULL THEN 'no_gmv'
            WHEN o.payment_value_total > g.gmv THEN 'overpaid' ELSE 'underpaid' END AS reason
FROM fact_orders o LEFT JOIN g USING (order_id) WHERE o.payment_value_total IS DISTINCT FROM g.gmv"""

REPORT_SQL = {
    "cohort_retention": COHORT_RETENTION_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "reconcile_payments_with_gmv": RECONCILE_PAYMENTS_WITH_GMV_SQL,
    "order_fact": FACT_ORDERS_SQL,
    "item_fact": FACT_ORDER_ITEMS_SQL,
    "monthly_kpi_cards": MONTHLY_KPI_CARDS_SQL,
    "kpi_cards_total": KPI_CARDS_TOTAL_SQL,
    "fulfilled_kpis_by_month": FULFILLED_KPIS_BY_MONTH_SQL,
    "state_drill_monthly_kpis": STATE_DRILL_MONTHLY_KPIS_SQL,
    "trailing_window_kpis": TRAILING_WINDOW_KPIS_SQL,
    "kpi_select_by_state": KPI_SELECT_BY_STATE_SQL,
    "delivery_time_by_month": DELIVERY_TIME_BY_MONTH_SQL,
    "item_contribution_by_category_month": ITEM_CONTRIBUTION_BY_CATEGORY_MONTH_SQL,
    "kpis_by_day_of_week": KPIS_BY_DAY_OF_WEEK_SQL,
    "daily_kpi_series": DAILY_KPI_SERIES_SQL,
    "iso_weekly_orders": ISO_WEEKLY_ORDERS_SQL,
    "monthly_revenue_yoy": MONTHLY_REVENUE_YOY_SQL,
    "orders_aov_trend": ORDERS_AOV_TREND_SQL,
    "revenue_decomposition": REVENUE_DECOMPOSITION_SQL,
    "seasonality_index": SEASONALITY_INDEX_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "cancel_rate_alerts": CANCEL_RATE_ALERTS_SQL,
    "new_vs_returning": NEW_VS_RETURNING_SQL,
    "fulfillment_funnel": FULFILLMENT_FUNNEL_SQL,
    "delivery_days_histogram": DELIVERY_DAYS_HISTOGRAM_SQL,
    "on_time_by_state": ON_TIME_BY_STATE_SQL,
    "on_time_by_category": ON_TIME_BY_CATEGORY_SQL,
    "cancel_rate_by_delay": CANCEL_RATE_BY_DELAY_SQL,
    "gmv_pareto_by_category": GMV_PARETO_BY_CATEGORY_SQL,
    "gmv_pareto_by_product": GMV_PARETO_BY_PRODUCT_SQL,
    "growth_size_matrix": GROWTH_SIZE_MATRIX_SQL,
    "portfolio_actions": PORTFOLIO_ACTIONS_SQL,
    "top_bottom_products": TOP_BOTTOM_PRODUCTS_SQL,
    "top_bottom_products_per_category": TOP_BOTTOM_PRODUCTS_PER_CATEGORY_SQL,
    "price_bands": PRICE_BANDS_SQL,
    "cancellation_loss": CANCELLATION_LOSS_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "rfm_segment_share": RFM_SEGMENT_SHARE_SQL,
    "rfm_segment_kpis": RFM_SEGMENT_KPIS_SQL,
    "at_risk_recall": AT_RISK_RECALL_SQL,
    "segment_top_states": SEGMENT_TOP_STATES_SQL,
    "segment_top_categories": SEGMENT_TOP_CATEGORIES_SQL,
    "order_item_match_indicator": ORDER_ITEM_MATCH_INDICATOR_SQL,
    "customer_identity_counts": CUSTOMER_IDENTITY_COUNTS_SQL,
    "order_status_shares": ORDER_STATUS_SHARES_SQL,
    "payment_fanout": PAYMENT_FANOUT_SQL,
    "untranslated_category_list": UNTRANSLATED_CATEGORY_LIST_SQL,
    "orphan_item_rows": ORPHAN_ITEM_ROWS_SQL,
    "item_join_coverage": ITEM_JOIN_COVERAGE_SQL,
    "malformed_timestamps": MALFORMED_TIMESTAMPS_SQL,
    "fact_gate_report": FACT_GATE_REPORT_SQL,
    "dim_date": DIM_DATE_SQL,
    "contribution_delta_by_state": CONTRIBUTION_DELTA_BY_STATE_SQL,
    "contribution_delta_by_category": CONTRIBUTION_DELTA_BY_CATEGORY_SQL,
    "contribution_delta_by_seller": CONTRIBUTION_DELTA_BY_SELLER_SQL,
}


WIDE_FACT_ORDERS_SQL = f"""WITH f AS ({FACT_ORDERS_SQL})
SELECT o.order_id, o.customer_id, o.order_status,
       CAST(o.order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date,
       CAST(o.order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
       CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       f.payment_value_total, f.items_cnt, f.order_purchase_date, f.delivered_days,
       f.estimated_gap_days, f.on_time_flag, f.is_canceled, f.revenue_order, f.orders_cnt,
       f.is_new_customer
FROM raw_orders o
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
JOIN f ON f.order_id = o.order_id AND f.customer_unique_id IS NOT DISTINCT FROM c.customer_unique_id
"""

WIDE_FACT_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
       i.freight_value, o.customer_id, o.order_status,
       CAST(o.order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       p.product_category_name, p.product_name_length, p.product_description_length,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm,
       p.product_width_cm, t.product_category_name_english,
       CAST(CAST(o.order_purchase_timestamp AS TIMESTAMP) AS DATE) AS order_date,
       CAST(i.price + i.freight_value AS DECIMAL(12,2)) AS item_gmv, CAST(1 AS SMALLINT) AS item_cnt
FROM raw_order_items i
LEFT JOIN raw_orders o ON o.order_id = i.order_id
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_category_translation t ON t.product_category_name = p.product_category_name
"""

_CAL_COLS = """date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(month(date_id) AS INTEGER) AS month_num, strftime(date_id, '%B') AS month_name,
       strftime(date_id, '%Y-%m') AS year_month, CAST(week(date_id) AS INTEGER) AS week_of_year,
       CAST(isodow(date_id) AS INTEGER) AS day_of_week, strftime(date_id, '%A') AS day_name,
       CAST(isodow(date_id) >= 6 AS SMALLINT) AS is_weekend,
       CAST(day(date_id) = 1 AS SMALLINT) AS is_month_start,
       CAST(date_id = last_day(date_id) AS SMALLINT) AS is_month_end"""

ORDER_ANALYSIS_SOURCE_SQL = f"""WITH f AS ({FACT_ORDERS_SQL}), cal AS ({DIM_DATE_SQL})
SELECT f.*, cal.* FROM f LEFT JOIN cal ON cal.date_id = f.order_purchase_date"""

ITEM_ANALYSIS_SOURCE_SQL = f"""WITH f AS ({FACT_ORDER_ITEMS_SQL}), cal AS ({DIM_DATE_SQL})
SELECT f.*, cal.* FROM f LEFT JOIN cal ON cal.date_id = f.order_date"""

_GRAIN = {t: ",".join(k) for t, k in GRAIN_KEYS.items()}
_PROFILE = {t: ",".join(k) for t, k in PROFILE_KEYS.items()}


def _repetition(table: str, keys: str) -> str:
    single = "," not in keys
    distinct = (f"COUNT(DISTINCT {keys})" if single else f"COUNT(DISTINCT ({keys}))")
    return (f"SELECT '{table}' AS table_name, '{keys}' AS key_columns, "
            f"(SELECT COUNT(*) FROM {table}) AS rows, "
            f"(SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM {table} "
            f"GROUP BY {keys})) AS surplus_rows, "
            f"(SELECT COUNT(*) FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {keys}) "
            f"WHERE n > 1) AS repeated_keys, "
            f"(SELECT COUNT(*) - {distinct} FROM {table}) AS rows_minus_distinct, "
            f"(SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM {table} "
            f"GROUP BY ALL_COLUMNS_OF_{table})) AS exact_repeat_rows")


def _columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields]


def _expand(sql: str) -> str:
    for t in _GRAIN:
        sql = sql.replace(f"ALL_COLUMNS_OF_{t}", ", ".join(_columns(t)))
    return sql


DUPLICATE_KEY_REPORT_SQL = _expand("\nUNION ALL\n".join(_repetition(t, k) for t, k in _GRAIN.items()))


def _null_rows(table: str) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
             f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, COUNT(*) AS rows FROM {table}"
             for c in _columns(table)]
    return "\nUNION ALL\n".join(parts)


_NULLS = "\nUNION ALL\n".join(_null_rows(t) for t in _GRAIN)

TOP_MISSING_COLUMNS_SQL = f"""WITH p AS ({_NULLS}),
r AS (SELECT *, COALESCE(100.0 * null_count / NULLIF(rows, 0), 0.0) AS null_pct FROM p),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY null_pct DESC, column_name)
                     AS INTEGER) AS rank FROM r)
SELECT table_name, column_name, rank, null_count, null_pct FROM k WHERE rank <= 10"""

AUDIT_TABLE_PROFILE_SQL = f"""WITH d AS ({_expand(chr(10).join(
    ('UNION ALL ' if i else '') + _repetition(t, k) for i, (t, k) in enumerate(_PROFILE.items())))}),
t AS ({TOP_MISSING_COLUMNS_SQL})
SELECT table_name, 'rows' AS metric, rows AS value, CAST(NULL AS DOUBLE) AS pct FROM d
UNION ALL SELECT table_name, 'columns', CASE table_name {" ".join(
    f"WHEN '{t}' THEN {len(_columns(t))}" for t in _GRAIN)} END, NULL FROM d
UNION ALL SELECT table_name, 'duplicates', surplus_rows,
                 COALESCE(100.0 * surplus_rows / NULLIF(rows, 0), 0.0) FROM d
UNION ALL SELECT table_name, 'null:' || column_name, null_count, null_pct FROM t"""

_FLAGS = FLAG_COLUMNS
_LIMITS = TEXT_LIMITS


def _constraints(table: str, cols: list[str], keys: str, not_null: tuple[str, ...]) -> str:
    rules = [f"SELECT '{table}' AS table_name, 'pk' AS rule, (SELECT COUNT(*) FROM (SELECT COUNT(*) AS n "
             f"FROM {table} GROUP BY {keys}) WHERE n > 1) AS violations"]
    rules += [f"SELECT '{table}', 'not_null_{c}', (SELECT COUNT(*) FROM {table} WHERE {c} IS NULL)"
              for c in not_null]
    rules += [f"SELECT '{table}', 'domain_{c}', (SELECT COUNT(*) FROM {table} "
              f"WHERE {c} IS NOT NULL AND {c} NOT IN (0, 1))" for c in _FLAGS if c in cols]
    rules += [f"SELECT '{table}', 'length_{c}', (SELECT COUNT(*) FROM {table} WHERE length({c}) > {n})"
              for c, n in _LIMITS.items() if c in cols]
    return "\nUNION ALL\n".join(rules)


def _mart_columns(name: str) -> list[str]:
    return [f.name for f in MART_SCHEMAS[name].fields]


CONSTRAINT_VIOLATIONS_SQL = (
    f"WITH fact_orders AS ({FACT_ORDERS_SQL}), fact_order_items AS ({FACT_ORDER_ITEMS_SQL}), "
    f"dim_date AS ({DIM_DATE_SQL})\n" + "\nUNION ALL\n".join([
        _constraints("fact_orders", _mart_columns("fact_orders"), "order_id",
                     ("order_id", "is_canceled")),
        _constraints("fact_order_items", _mart_columns("fact_order_items"),
                     "order_id, order_item_id", ("order_id", "order_item_id")),
        _constraints("dim_date", _mart_columns("dim_date"), "date_id", ("date_id",))]))

MART_CHECKS_SQL = f"""WITH fact_orders AS ({FACT_ORDERS_SQL}), fact_order_items AS ({FACT_ORDER_ITEMS_SQL}),
dim_date AS ({DIM_DATE_SQL}),
untranslated AS (SELECT * FROM raw_products p WHERE NOT EXISTS (
  SELECT 1 FROM raw_category_translation t WHERE t.product_category_name = p.product_category_name))
SELECT 'fact_orders' AS table_name, 'duplicate_keys' AS check_name,
       CAST((SELECT COUNT(*) FROM (SELECT COUNT(*) n FROM fact_orders GROUP BY order_id) WHERE n > 1) AS DOUBLE) AS value,
       CAST(NULL AS DATE) AS date_value
UNION ALL SELECT 'fact_orders', 'rows_minus_distinct_keys', (SELECT COUNT(*) - COUNT(DISTINCT order_id) FROM fact_orders), NULL
UNION ALL SELECT 'fact_orders', 'payment_total_null_rate', (SELECT AVG(CAST(payment_value_total IS NULL AS INTEGER)) FROM fact_orders), NULL
UNION ALL SELECT 'fact_orders', 'items_cnt_null_rate', (SELECT AVG(CAST(items_cnt IS NULL AS INTEGER)) FROM fact_orders), NULL
UNION ALL SELECT 'fact_orders', 'payment_total_min', (SELECT MIN(payment_value_total) FROM fact_orders), NULL
UNION ALL SELECT 'fact_orders', 'payment_total_max', (SELECT MAX(payment_value_total) FROM fact_orders), NULL
UNION ALL SELECT 'fact_orders', 'payment_total_avg', (SELECT AVG(CAST(payment_value_total AS DOUBLE)) FROM fact_orders), NULL
UNION ALL SELECT 'fact_order_items', 'duplicate_keys', (SELECT COUNT(*) FROM (SELECT COUNT(*) n FROM fact_order_items GROUP BY order_id, order_item_id) WHERE n > 1), NULL
UNION ALL SELECT 'fact_order_items', 'rows_minus_distinct_keys', (SELECT COUNT(*) - COUNT(DISTINCT (order_id, order_item_id)) FROM fact_order_items), NULL
UNION ALL SELECT 'fact_order_items', 'negative_gmv', (SELECT COUNT(*) FROM fact_order_items WHERE item_gmv < 0), NULL
UNION ALL SELECT 'fact_order_items', 'null_gmv', (SELECT COUNT(*) FROM fact_order_items WHERE item_gmv IS NULL), NULL
UNION ALL SELECT 'fact_order_items', 'gmv_min', (SELECT MIN(item_gmv) FROM fact_order_items), NULL
UNION ALL SELECT 'fact_order_items', 'gmv_max', (SELECT MAX(item_gmv) FROM fact_order_items), NULL
UNION ALL SELECT 'fact_order_items', 'gmv_avg', (SELECT AVG(CAST(item_gmv AS DOUBLE)) FROM fact_order_items), NULL
UNION ALL SELECT 'fact_order_items', 'items_without_order', (SELECT COUNT(*) FROM raw_order_items i WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)), NULL
UNION ALL SELECT 'fact_order_items', 'items_without_product', (SELECT COUNT(*) FROM raw_order_items i WHERE NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = i.product_id)), NULL
UNION ALL SELECT 'fact_order_items', 'items_total', (SELECT COUNT(*) FROM raw_order_items), NULL
UNION ALL SELECT 'fact_order_items', 'products_untranslated', (SELECT COUNT(*) FROM untranslated), NULL
UNION ALL SELECT 'fact_order_items', 'products_total', (SELECT COUNT(*) FROM raw_products), NULL
UNION ALL SELECT 'dim_date', 'duplicate_keys', (SELECT COUNT(*) FROM (SELECT COUNT(*) n FROM dim_date GROUP BY date_id) WHERE n > 1), NULL
UNION ALL SELECT 'dim_date', 'days', (SELECT COUNT(*) FROM dim_date), NULL
UNION ALL SELECT 'dim_date', 'first_date', NULL, (SELECT MIN(date_id) FROM dim_date)
UNION ALL SELECT 'dim_date', 'last_date', NULL, (SELECT MAX(date_id) FROM dim_date)"""

REPORT_SQL.update({
    "wide_fact_orders": WIDE_FACT_ORDERS_SQL,
    "wide_fact_order_items": WIDE_FACT_ORDER_ITEMS_SQL,
    "order_analysis_source": ORDER_ANALYSIS_SOURCE_SQL,
    "item_analysis_source": ITEM_ANALYSIS_SOURCE_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "top_missing_columns": TOP_MISSING_COLUMNS_SQL,
    "audit_table_profile": AUDIT_TABLE_PROFILE_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "mart_checks": MART_CHECKS_SQL,
})


def _money_rows(table: str, col: str) -> str:
    stats = [("count", f"CAST(COUNT({col}) AS DOUBLE)"), ("mean", f"AVG(CAST({col} AS DOUBLE))"),
             ("std", f"STDDEV_SAMP(CAST({col} AS DOUBLE))"), ("min", f"CAST(MIN({col}) AS DOUBLE)"),
             ("p25", f"QUANTILE_CONT(CAST({col} AS DOUBLE), 0.25)"),
             ("p50", f"QUANTILE_CONT(CAST({col} AS DOUBLE), 0.5)"),
             ("p75", f"QUANTILE_CONT(CAST({col} AS DOUBLE), 0.75)"),
             ("p99", f"QUANTILE_CONT(CAST({col} AS DOUBLE), 0.99)"),
             ("max", f"CAST(MAX({col}) AS DOUBLE)")]
    return "\nUNION ALL\n".join(
        f"SELECT 'money', '{table}', '{col}_{name}', (SELECT {expr} FROM {table}), CAST(NULL AS DOUBLE)"
        for name, expr in stats)


_PCT = "COALESCE(100.0 * ({n}) / NULLIF((SELECT COUNT(*) FROM {t}), 0), 0.0)"
_CORE = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_customers", "raw_products")
_AUDIT_DUP = {"raw_orders": "order_id", "raw_order_items": "order_id,order_item_id",
              "raw_customers": "customer_id", "raw_products": "product_id"}
_TS = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _audit_sql() -> str:
    parts = []
    for t in _CORE:
        parts.append(f"SELECT 'shape' AS section, '{t}' AS table_name, 'rows' AS metric, "
                     f"CAST((SELECT COUNT(*) FROM {t}) AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS pct")
        parts.append(f"SELECT 'shape', '{t}', 'columns', {float(len(_columns(t)))}, NULL")
    for t, k in _AUDIT_DUP.items():
        n = f"SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM {t} GROUP BY {k})"
        parts.append(f"SELECT 'duplicates', '{t}', '{k}', CAST(({n}) AS DOUBLE), "
                     + _PCT.format(n=n, t=t))
    for c in ("order_purchase_timestamp", "order_delivered_customer_date",
              "order_estimated_delivery_date"):
        n = f"SELECT COUNT(*) FROM raw_orders WHERE {c} IS NULL"
        parts.append(f"SELECT 'missing', 'raw_orders', '{c}', CAST(({n}) AS DOUBLE), "
                     + _PCT.format(n=n, t="raw_orders"))
    parts.append("SELECT 'status', 'raw_orders', COALESCE(order_status, 'NULL'), CAST(COUNT(*) AS DOUBLE), "
                 "100.0 * COUNT(*) / (SELECT COUNT(*) FROM raw_orders) FROM raw_orders GROUP BY 3")
    for metric, left, right, key in (("orders_with_items", "raw_orders", "raw_order_items", "order_id"),
                                     ("items_with_product", "raw_order_items", "raw_products", "product_id"),
                                     ("orders_with_payment", "raw_orders", "raw_order_payments", "order_id")):
        n = (f"SELECT COUNT(*) FROM {left} l WHERE EXISTS "
             f"(SELECT 1 FROM {right} r WHERE r.{key} = l.{key})")
        parts.append(f"SELECT 'coverage', '{left}', '{metric}', CAST(({n}) AS DOUBLE), "
                     + _PCT.format(n=n, t=left))
    parts.append(_money_rows("raw_order_items", "price"))
    parts.append(_money_rows("raw_order_items", "freight_value"))
    parts.append(_money_rows("raw_order_payments", "payment_value"))
    p = _TS.format(c="order_purchase_timestamp")
    d = _TS.format(c="order_delivered_customer_date")
    e = _TS.format(c="order_estimated_delivery_date")
    for metric, cond in (("delivered_before_purchase", f"({d}) < ({p})"),
                         ("delivered_after_estimate", f"({d}) > ({e})")):
        n = f"SELECT COUNT(*) FROM raw_orders WHERE {cond}"
        parts.append(f"SELECT 'time', 'raw_orders', '{metric}', CAST(({n}) AS DOUBLE), "
                     + _PCT.format(n=n, t="raw_orders"))
    return "\nUNION ALL\n".join(parts)


RAW_DATA_AUDIT_SQL = _audit_sql()
REPORT_SQL["raw_data_audit"] = RAW_DATA_AUDIT_SQL

# Monthly KPIs of the orders holding the English category with the largest GMV.
CATEGORY_DRILL_MONTHLY_KPIS_SQL = f"""{_FI},
top AS (SELECT product_category_en FROM fact_order_items WHERE product_category_en IS NOT NULL
        GROUP BY 1 ORDER BY SUM(item_gmv) DESC NULLS LAST, 1 LIMIT 1),
q AS (SELECT DISTINCT order_id FROM fact_order_items
      WHERE product_category_en = (SELECT product_category_en FROM top))
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, {_KPIS}
FROM fact_orders WHERE order_id IN (SELECT order_id FROM q) GROUP BY 1"""
REPORT_SQL["category_drill_monthly_kpis"] = CATEGORY_DRILL_MONTHLY_KPIS_SQL

# Headline KPIs over the latest complete calendar year of purchases.
KPI_CARDS_DATE_RANGE_SQL = f"""{_F},
y AS (SELECT CASE WHEN month(MAX(order_purchase_date)) = 12 AND day(MAX(order_purchase_date)) = 31
                  THEN year(MAX(order_purchase_date)) ELSE year(MAX(order_purchase_date)) - 1 END AS yr
      FROM fact_orders),
b AS (SELECT make_date(CAST(yr AS INTEGER), 1, 1) AS s, make_date(CAST(yr AS INTEGER), 12, 31) AS e FROM y)
SELECT b.s AS start_date, b.e AS end_date, {_KPIS}
FROM b LEFT JOIN fact_orders ON order_purchase_date BETWEEN b.s AND b.e
GROUP BY b.s, b.e"""

# The order fact with whole days rounded down rather than toward zero.
FACT_ORDERS_FLOOR_DAYS_SQL = (
    FACT_ORDERS_SQL
    .replace("CAST(date_sub('day', ts, dts) AS INTEGER)",
             "CAST(floor(epoch_us(dts - ts) / 86400000000) AS INTEGER)")
    .replace("CAST(date_sub('day', ets, dts) AS INTEGER)",
             "CAST(floor(epoch_us(dts - ets) / 86400000000) AS INTEGER)"))

REPORT_SQL["kpi_cards_date_range"] = KPI_CARDS_DATE_RANGE_SQL
REPORT_SQL["fact_orders_floor_days"] = FACT_ORDERS_FLOOR_DAYS_SQL

# Late orders by who lost the time: the seller before hand-over, or the carrier after it.
LATE_DELIVERY_CAUSES_SQL = f"""{_F},
d AS (SELECT order_id, MAX({_TS.format(c="shipping_limit_date")}) AS deadline FROM raw_order_items GROUP BY 1),
c AS (SELECT f.customer_state, f.estimated_gap_days AS gap,
             CASE WHEN h > deadline THEN 'seller' WHEN h <= deadline THEN 'carrier' ELSE 'unknown' END AS cause
      FROM fact_orders f LEFT JOIN d USING (order_id)
      LEFT JOIN (SELECT order_id, {_TS.format(c="order_delivered_carrier_date")} AS h FROM raw_orders) r USING (order_id)
      WHERE f.on_time_flag = 0)
SELECT customer_state, cause, COUNT(*) AS orders, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY customer_state) AS share,
       AVG(gap) AS mean_gap_days
FROM c GROUP BY 1, 2"""

# Items and their orders by the distance between the zip prefixes of seller and customer.
FREIGHT_BY_DISTANCE_SQL = f"""{_FI},
g AS (SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
      FROM (SELECT DISTINCT * FROM raw_geolocation) GROUP BY 1),
k AS (SELECT i.order_id, i.freight_value,
             6371 * 2 * ASIN(SQRT(SIN(RADIANS(b.lat - a.lat) / 2) ** 2
               + COS(RADIANS(a.lat)) * COS(RADIANS(b.lat)) * SIN(RADIANS(b.lng - a.lng) / 2) ** 2)) AS km
      FROM fact_order_items i LEFT JOIN raw_sellers s ON s.seller_id = i.seller_id
      LEFT JOIN raw_customers c ON c.customer_id = i.customer_id
      LEFT JOIN g a ON a.zip = s.seller_zip_code_prefix LEFT JOIN g b ON b.zip = c.customer_zip_code_prefix),
n AS (SELECT order_id, freight_value, CASE WHEN km >= 2000 THEN 2000 WHEN km >= 1000 THEN 1000 WHEN km >= 500 THEN 500
                                           WHEN km >= 100 THEN 100 WHEN km >= 0 THEN 0 END AS from_km FROM k),
o AS (SELECT from_km, COUNT(*) AS orders, AVG(delivered_days) AS days, AVG(on_time_flag) AS rate
      FROM (SELECT DISTINCT from_km, order_id FROM n) JOIN fact_orders USING (order_id) GROUP BY 1)
SELECT n.from_km, COUNT(*) AS items, AVG(n.freight_value) AS mean_freight, COALESCE(MAX(o.orders), 0) AS orders,
       MAX(o.days) AS mean_delivered_days, MAX(o.rate) AS on_time_rate
FROM n LEFT JOIN o ON o.from_km IS NOT DISTINCT FROM n.from_km GROUP BY 1"""

# Words of bad and good reviews per category.
COMPLAINT_WORDS_SQL = r"""WITH v AS (
  SELECT DISTINCT review_id, order_id, review_score < 3 AS bad, list_distinct(list_transform(regexp_extract_all(
           concat_ws(chr(10), review_comment_title, review_comment_message), '\p{L}[\p{L}\p{M}]*'), lambda w: lower(w))) AS words
  FROM raw_reviews WHERE review_score IN (1, 2, 4, 5)),
c AS (SELECT DISTINCT i.order_id, t.product_category_name_english AS category FROM raw_order_items i
      LEFT JOIN raw_products p USING (product_id) LEFT JOIN raw_category_translation t USING (product_category_name)),
j AS (SELECT category, review_id, order_id, bad, words FROM v JOIN c USING (order_id) WHERE len(words) > 0),
a AS (SELECT category, COUNT(*) FILTER (bad) AS bad, COUNT(*) FILTER (NOT bad) AS good FROM j GROUP BY 1),
w AS (SELECT category, word, COUNT(*) FILTER (bad) AS bad, COUNT(*) FILTER (NOT bad) AS good
      FROM (SELECT category, bad, unnest(words) AS word FROM j) GROUP BY 1, 2)
SELECT w.category, w.word, w.bad, w.good, w.bad / NULLIF(a.bad, 0), w.good / NULLIF(a.good, 0),
       w.bad / NULLIF(a.bad, 0) - w.good / NULLIF(a.good, 0)
FROM w JOIN a ON a.category IS NOT DISTINCT FROM w.category"""

REPORT_SQL.update({
    "late_delivery_causes": LATE_DELIVERY_CAUSES_SQL,
    "freight_by_distance": FREIGHT_BY_DISTANCE_SQL,
    "complaint_words": COMPLAINT_WORDS_SQL,
})

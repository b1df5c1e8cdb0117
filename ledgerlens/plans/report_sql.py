"""Reference SQL of the reports, for checking them on DuckDB.

Each constant computes one report of :mod:`ledgerlens.plans.reports` from
the raw tables registered as views ``order_lines``, ``order_returns`` and
``managers``. They are written the plain single-machine way (``NOT IN``,
unpartitioned ``percent_rank``/``rank``/``lead`` windows, self joins), so
they check the distributed plans independently. Doubles are rounded with
``sign(x) * floor(|x| * 10^d + 0.5 + 1e-9) / 10^d``; count ratios in exact
integer arithmetic.
"""

from __future__ import annotations


def _r(x: str, d: int) -> str:
    """Half-away-from-zero rounding of a double expression."""
    s = 10**d
    return f"(sign({x}) * floor(abs({x}) * {s}.0 + 0.5 + 1e-9) / {s}.0 + 0.0)"


def _cr(n: str, t: str, d: int, scale: int = 1) -> str:
    """Exact rounded ratio scale * n / t of non-negative integers; NULL if t = 0."""
    k = scale * 10**d
    return (
        f"(CASE WHEN ({t}) > 0 THEN CAST((CAST({2 * k} AS HUGEINT) * ({n}) + ({t})) // (2 * ({t})) AS DOUBLE)"
        f" / {10**d}.0 END)"
    )


_NET = "net AS (SELECT * FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM order_returns))"

_METRICS = """metrics AS (
  SELECT customer_id, max(order_ts) AS last_order_ts,
         CAST(date_diff('day', CAST(max(order_ts) AS DATE), DATE '2020-12-31') AS INTEGER) AS recency,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS monetary
  FROM net GROUP BY customer_id)"""

_SCORES = f"""pr AS (
  SELECT *,
    CAST(floor(percent_rank() OVER (ORDER BY recency DESC) * 100 + 0.5 + 1e-9) AS INTEGER) AS rh,
    CAST(floor(percent_rank() OVER (ORDER BY frequency) * 100 + 0.5 + 1e-9) AS INTEGER) AS fh,
    CAST(floor(percent_rank() OVER (ORDER BY monetary) * 100 + 0.5 + 1e-9) AS INTEGER) AS mh
  FROM metrics),
scores AS (
  SELECT customer_id, last_order_ts, recency, frequency, monetary,
    rh / 100.0 AS r_rank, fh / 100.0 AS f_rank, mh / 100.0 AS m_rank,
    CAST(CASE WHEN rh < 25 THEN 1 WHEN rh <= 50 THEN 2 WHEN rh <= 75 THEN 3 ELSE 4 END AS INTEGER) AS r_score,
    CAST(CASE WHEN fh < 25 THEN 1 WHEN fh <= 50 THEN 2 WHEN fh <= 75 THEN 3 ELSE 4 END AS INTEGER) AS f_score,
    CAST(CASE WHEN mh < 25 THEN 1 WHEN mh <= 50 THEN 2 WHEN mh <= 75 THEN 3 ELSE 4 END AS INTEGER) AS m_score
  FROM pr)"""

_TIERS = """tiers AS (
  SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS total_score,
    CASE WHEN r_score + f_score + m_score >= 12 THEN 'vip'
         WHEN r_score + f_score + m_score >= 9 THEN 'excellent'
         WHEN r_score + f_score + m_score >= 6 THEN 'regular'
         WHEN r_score + f_score + m_score >= 4 THEN 'new' ELSE 'dormant' END AS grade,
    CASE WHEN r_score + f_score + m_score >= 12 THEN 'VIP'
         WHEN r_score + f_score + m_score >= 9 THEN 'Gold'
         WHEN r_score + f_score + m_score >= 6 THEN 'Silver'
         WHEN r_score + f_score + m_score >= 4 THEN 'Bronze' ELSE 'White' END AS tier,
    CAST(CASE WHEN r_score + f_score + m_score >= 12 THEN 5
         WHEN r_score + f_score + m_score >= 9 THEN 4
         WHEN r_score + f_score + m_score >= 6 THEN 3
         WHEN r_score + f_score + m_score >= 4 THEN 2 ELSE 1 END AS INTEGER) AS tier_order
  FROM scores)"""

_WITH_NET = f"WITH {_NET}\n"
_WITH_METRICS = f"WITH {_NET},\n{_METRICS}\n"
_WITH_SCORES = f"WITH {_NET},\n{_METRICS},\n{_SCORES}\n"
_WITH_TIERS = f"WITH {_NET},\n{_METRICS},\n{_SCORES},\n{_TIERS}\n"

_SUMS = """CAST(round(sum(sales), 0) AS DECIMAL(38,0)) AS sales,
  CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(round(sum(discount), 2) AS DECIMAL(38,2)) AS discount,
  CAST(round(sum(profit), 0) AS DECIMAL(38,0)) AS profit"""

SALES_TOTALS_SQL = _WITH_NET + f"SELECT CAST(count(*) AS BIGINT) AS n_lines, {_SUMS} FROM net"

SEGMENT_SHARE_SQL = _WITH_NET + f"""SELECT segment, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
  {_cr('count(*)', 'sum(count(*)) OVER ()', 2, 100)} AS line_pct
FROM net GROUP BY segment ORDER BY segment NULLS FIRST"""

REGION_SUMMARY_SQL = _WITH_NET + f"""SELECT region, CAST(count(*) AS BIGINT) AS n_lines,
  {_cr('count(*)', 'sum(count(*)) OVER ()', 2, 100)} AS line_pct, {_SUMS}
FROM net GROUP BY region ORDER BY region NULLS FIRST"""

MONTHLY_ORDERS_YOY_SQL = _WITH_NET + f""", per AS (
  SELECT strftime(order_ts, '%m') AS month, year(order_ts) AS y, count(DISTINCT order_id) AS n
  FROM net GROUP BY 1, 2),
folded AS (
  SELECT month,
    CAST(coalesce(sum(n) FILTER (WHERE y = 2017), 0) AS BIGINT) AS n_2017,
    CAST(coalesce(sum(n) FILTER (WHERE y = 2018), 0) AS BIGINT) AS n_2018,
    CAST(coalesce(sum(n) FILTER (WHERE y = 2019), 0) AS BIGINT) AS n_2019,
    CAST(coalesce(sum(n) FILTER (WHERE y = 2020), 0) AS BIGINT) AS n_2020
  FROM per GROUP BY month)
SELECT month, n_2017, n_2018, n_2019, n_2020,
  {_cr('n_2018', 'n_2017', 2, 100)} AS idx_2018,
  {_cr('n_2019', 'n_2018', 2, 100)} AS idx_2019,
  {_cr('n_2020', 'n_2019', 2, 100)} AS idx_2020
FROM folded ORDER BY month"""

_SUBCATS = _WITH_NET + f""", per AS (
  SELECT category, sub_category, CAST(count(*) AS BIGINT) AS n_lines,
    {_cr('count(*)', 'sum(count(*)) OVER ()', 2, 100)} AS line_pct,
    CAST(round(sum(sales * discount), 0) AS DECIMAL(38,0)) AS discount_amount,
    CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(round(sum(discount), 2) AS DECIMAL(38,2)) AS discount,
    CAST(round(sum(profit), 0) AS DECIMAL(38,0)) AS profit
  FROM net GROUP BY category, sub_category)
"""

TOP_SUBCATEGORIES_SQL = _SUBCATS + "SELECT * FROM per ORDER BY n_lines DESC, category, sub_category LIMIT 10"

BOTTOM_SUBCATEGORIES_SQL = _SUBCATS + "SELECT * FROM per ORDER BY n_lines ASC, category, sub_category LIMIT 10"

MONTHLY_AVERAGE_SALES_SQL = _WITH_NET + """SELECT strftime(order_ts, '%y-%m') AS month,
  CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_sales,
  CAST(sum(profit) AS DOUBLE) / nullif(count(profit), 0) AS avg_profit
FROM net GROUP BY 1 ORDER BY avg_sales DESC"""

ORDERS_PER_REGION_SQL = _WITH_NET + """SELECT region, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders
FROM net GROUP BY region"""

MONTHLY_LINES_BY_YEAR_SQL = _WITH_NET + """SELECT strftime(order_ts, '%m') AS month,
  CAST(count(*) FILTER (WHERE year(order_ts) = 2017) AS BIGINT) AS n_2017,
  CAST(count(*) FILTER (WHERE year(order_ts) = 2018) AS BIGINT) AS n_2018,
  CAST(count(*) FILTER (WHERE year(order_ts) = 2019) AS BIGINT) AS n_2019,
  CAST(count(*) FILTER (WHERE year(order_ts) = 2020) AS BIGINT) AS n_2020
FROM net GROUP BY 1 ORDER BY 1"""

REPS_PER_AREA_SQL = """SELECT area, CAST(count(DISTINCT sales_rep) AS BIGINT) AS n_reps
FROM managers GROUP BY area"""

AREA_WORKLOAD_SQL = _WITH_NET + f""", branches AS (
  SELECT area, CAST(count(DISTINCT branch) AS BIGINT) AS n_branches FROM managers GROUP BY area),
demand AS (
  SELECT region, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
  FROM net GROUP BY region)
SELECT area, n_branches, n_orders, {_cr('n_orders', 'n_branches', 0)} AS orders_per_branch,
  n_customers, {_cr('n_customers', 'n_branches', 0)} AS customers_per_branch
FROM branches JOIN demand ON region = area ORDER BY orders_per_branch DESC, customers_per_branch DESC"""

LATEST_ORDER_TS_SQL = "SELECT max(order_ts) AS latest_order_ts FROM order_lines"

RFM_BASE_SQL = _WITH_NET + """SELECT customer_id, max(order_ts) AS last_order_ts,
  CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
  CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS monetary
FROM net GROUP BY customer_id"""

RFM_METRICS_SQL = _WITH_METRICS + "SELECT * FROM metrics"

RFM_PERCENT_RANKS_SQL = _WITH_SCORES + """SELECT customer_id, recency, frequency, monetary,
  r_rank, f_rank, m_rank FROM scores"""

FREQUENCY_CUME_DIST_SQL = _WITH_METRICS + f"""SELECT customer_id, frequency,
  {_r('cume_dist() OVER (ORDER BY frequency)', 2)} AS cume FROM metrics"""

FREQUENCY_VALUE_GROUPS_SQL = _WITH_METRICS + """, g AS (
  SELECT CASE WHEN frequency < 0.25 THEN 'F1' WHEN frequency <= 0.5 THEN 'F2'
              WHEN frequency <= 0.75 THEN 'F3' ELSE 'F4' END AS f_group FROM metrics)
SELECT f_group, CAST(count(*) AS BIGINT) AS n_customers,
  count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM g GROUP BY f_group"""

FREQUENCY_RANK_GROUPS_SQL = """WITH f AS (
  SELECT customer_id, count(DISTINCT order_id) AS frequency FROM order_lines GROUP BY customer_id),
r AS (SELECT floor(percent_rank() OVER (ORDER BY frequency) * 100 + 0.5 + 1e-9) AS fh FROM f),
g AS (SELECT CASE WHEN fh < 25 THEN 'F1' WHEN fh <= 50 THEN 'F2' WHEN fh <= 75 THEN 'F3' ELSE 'F4' END AS f_group FROM r)
SELECT f_group, CAST(count(*) AS BIGINT) AS n_customers,
  count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM g GROUP BY f_group ORDER BY f_group"""

MONETARY_QUARTILES_SQL = _WITH_METRICS + """, o AS (
  SELECT monetary, row_number() OVER (ORDER BY monetary) - 1 AS idx, count(*) OVER () AS n FROM metrics)
SELECT min(monetary) AS min,
  max(CASE WHEN idx = floor(0.25 * (n - 1)) THEN monetary END) AS q1,
  max(CASE WHEN idx = floor(0.5 * (n - 1)) THEN monetary END) AS q2,
  max(CASE WHEN idx = floor(0.75 * (n - 1)) THEN monetary END) AS q3,
  max(monetary) AS max FROM o"""

RFM_SCORES_SQL = _WITH_SCORES + "SELECT * FROM scores"


def _contribution_sql(score: str, order: bool) -> str:
    per = f"""SELECT {score}, CAST(count(*) AS BIGINT) AS n_customers,
    CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS customer_share,
    CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,
    CAST(sum(monetary) AS DOUBLE) / CAST(sum(sum(monetary)) OVER () AS DOUBLE) AS rs
  FROM scores GROUP BY {score}"""
    tail = f" ORDER BY {score}" if order else ""
    return _WITH_SCORES + f""", per AS ({per})
SELECT {score}, n_customers, customer_share, revenue, {_r('rs', 2)} AS revenue_share,
  {_r('rs / customer_share', 3)} AS effect FROM per{tail}"""


RECENCY_CONTRIBUTION_SQL = _contribution_sql("r_score", True)
FREQUENCY_CONTRIBUTION_SQL = _contribution_sql("f_score", False)
MONETARY_CONTRIBUTION_SQL = _contribution_sql("m_score", False)


def _effect_sql(score: str) -> str:
    return f"""per_{score} AS (
  SELECT {_r(f'(CAST(sum(monetary) AS DOUBLE) / CAST(sum(sum(monetary)) OVER () AS DOUBLE))'
             f' / (CAST(count(*) AS DOUBLE) / sum(count(*)) OVER ())', 3)} AS effect
  FROM scores GROUP BY {score})"""


_EFFECTS = (
    _WITH_SCORES
    + ", "
    + ",\n".join(_effect_sql(s) for s in ("r_score", "f_score", "m_score"))
    + """,
totals AS (
  SELECT (SELECT sum(effect) FROM per_r_score) AS r_effect_total,
         (SELECT sum(effect) FROM per_f_score) AS f_effect_total,
         (SELECT sum(effect) FROM per_m_score) AS m_effect_total)
"""
)

RECENCY_EFFECT_TOTAL_SQL = _EFFECTS + "SELECT r_effect_total FROM totals"
FREQUENCY_EFFECT_TOTAL_SQL = _EFFECTS + "SELECT f_effect_total FROM totals"
MONETARY_EFFECT_TOTAL_SQL = _EFFECTS + "SELECT m_effect_total FROM totals"
RFM_EFFECT_VIEWS_SQL = _EFFECTS + "SELECT r_effect_total, f_effect_total, m_effect_total FROM totals"

RFM_WEIGHTS_SQL = _EFFECTS + f"""SELECT
  {_r('r_effect_total / nullif(r_effect_total + f_effect_total + m_effect_total, 0)', 2)} AS r_weight,
  {_r('f_effect_total / nullif(r_effect_total + f_effect_total + m_effect_total, 0)', 2)} AS f_weight,
  {_r('m_effect_total / nullif(r_effect_total + f_effect_total + m_effect_total, 0)', 2)} AS m_weight
FROM totals"""

RFM_CELL_DISTRIBUTION_SQL = _WITH_SCORES + """SELECT r_score, f_score, m_score,
  CAST(r_score + f_score + m_score AS INTEGER) AS total_score,
  CAST(count(*) AS BIGINT) AS n_customers,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS ratio
FROM scores GROUP BY r_score, f_score, m_score"""

RFM_WEIGHTED_SCORE_SQL = _WITH_SCORES + """SELECT *,
  CAST(round(CAST(0.32 AS DECIMAL(4,2)) * r_score + CAST(0.35 AS DECIMAL(4,2)) * f_score
             + CAST(0.33 AS DECIMAL(4,2)) * m_score, 2) AS DOUBLE) AS weighted_score
FROM scores"""

RFM_GRADE_PROFILES_SQL = _WITH_TIERS + """SELECT DISTINCT recency, frequency, monetary, r_score, f_score, m_score,
  total_score, grade FROM tiers"""

GRADE_DISTRIBUTION_SQL = _WITH_TIERS + """SELECT grade, CAST(count(*) AS BIGINT) AS n_customers,
  count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM tiers GROUP BY grade ORDER BY grade"""

CUSTOMER_TIERS_SQL = _WITH_TIERS + "SELECT * FROM tiers"

TUKEY_PAIR_STATS_SQL = _WITH_TIERS + """, g AS (
  SELECT grade AS g, count(*) AS n, avg(CAST(total_score AS DOUBLE)) AS mean,
         var_pop(CAST(total_score AS DOUBLE)) AS var FROM tiers GROUP BY grade),
tot AS (SELECT count(*) AS k, sum(n) AS nn, sum(n * var) AS ssw FROM g),
p AS (
  SELECT a.g AS group1, b.g AS group2, a.n AS n1, b.n AS n2, b.mean - a.mean AS mean_diff,
    CASE WHEN tot.nn - tot.k > 0 AND tot.ssw > 0
         THEN sqrt(tot.ssw / (tot.nn - tot.k) / 2.0 * (1.0 / a.n + 1.0 / b.n)) END AS std_err,
    CAST(tot.k AS INTEGER) AS n_groups, CAST(tot.nn - tot.k AS BIGINT) AS dof
  FROM g a JOIN g b ON a.g < b.g, tot)
SELECT group1, group2, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, mean_diff, std_err,
  abs(mean_diff) / std_err AS q_stat, n_groups, dof FROM p"""

_UNITS = """sales / nullif(quantity, 0) AS us, profit / nullif(quantity, 0) AS up,
  sales / nullif(quantity, 0) * (1 - discount) AS upr"""

SUBCATEGORY_UNIT_ECONOMICS_SQL = _WITH_NET + f""", l AS (SELECT *, {_UNITS} FROM net),
per AS (
  SELECT category, sub_category, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
    CAST(count(*) AS BIGINT) AS n_lines, avg(quantity) AS q, avg(us) AS us, avg(up) AS up, avg(upr) AS upr
  FROM l GROUP BY category, sub_category)
SELECT category, sub_category, n_orders, n_lines, {_r('q', 1)} AS avg_quantity,
  {_r('us', 0)} AS unit_sales, {_r('up', 0)} AS unit_profit, {_r('upr', 2)} AS unit_price,
  CAST(rank() OVER (ORDER BY us DESC NULLS LAST) AS INTEGER) AS sales_rank,
  CAST(rank() OVER (ORDER BY up DESC NULLS LAST) AS INTEGER) AS profit_rank
FROM per"""


def _bands_sql(where: str) -> str:
    return _WITH_NET + f""", l AS (
  SELECT *, {_UNITS},
    CASE WHEN discount < 0.10 THEN 'grp_1' WHEN discount < 0.25 THEN 'grp_2'
         WHEN discount < 0.40 THEN 'grp_3' WHEN discount < 0.55 THEN 'grp_4'
         WHEN discount < 0.70 THEN 'grp_5' ELSE 'grp_6' END AS discount_band
  FROM net {where})
SELECT category, sub_category, discount_band, CAST(count(*) AS BIGINT) AS n_lines,
  {_cr('count(*)', 'sum(count(*)) OVER ()', 2)} AS ratio,
  {_r('avg(us)', 0)} AS unit_sales, {_r('avg(up)', 0)} AS unit_profit,
  {_r('avg(upr)', 2)} AS unit_price, {_r('avg(discount)', 2)} AS avg_discount
FROM l GROUP BY category, sub_category, discount_band ORDER BY unit_profit DESC NULLS LAST"""


DISCOUNT_BANDS_SQL = _bands_sql("")
DISCOUNT_BANDS_FOCUS_SQL = _bands_sql("WHERE sub_category IN ('Stationery', 'Desks', 'Bookcases')")

QUANTITY_STATS_SQL = _WITH_NET + f"""SELECT category, sub_category,
  {_r('avg(quantity)', 2)} AS avg_quantity, min(quantity) AS min_quantity, max(quantity) AS max_quantity,
  {_r('var_pop(quantity)', 2)} AS var_quantity
FROM net GROUP BY category, sub_category ORDER BY avg_quantity DESC"""

DISCOUNT_LEVEL_SUMMARY_SQL = _WITH_TIERS + f""", l AS (
  SELECT * FROM net WHERE customer_id IN (SELECT customer_id FROM tiers)),
per AS (
  SELECT discount, count(DISTINCT order_id) AS n_orders, sum(quantity) AS quantity,
    avg(sales) AS s, avg(profit) AS p FROM l GROUP BY discount)
SELECT discount, CAST(n_orders AS BIGINT) AS n_orders,
  {_cr('n_orders', 'sum(n_orders) OVER ()', 2)} AS order_ratio,
  CAST(quantity AS BIGINT) AS quantity,
  {_cr('quantity', 'sum(quantity) OVER ()', 2)} AS quantity_ratio,
  CAST(trunc(s) AS BIGINT) AS avg_sales, CAST(trunc(p) AS BIGINT) AS avg_profit
FROM per ORDER BY discount DESC NULLS LAST"""

SUBCATEGORY_BUYER_PROFILE_SQL = _WITH_NET + f""", b AS (
  SELECT customer_id, category, sub_category, avg(sales) AS ms, avg(quantity) AS mq
  FROM net GROUP BY 1, 2, 3),
per AS (
  SELECT category, sub_category, count(*) AS n_buyers,
    avg(mq) AS q, avg(ms) AS s, avg(ms / nullif(mq, 0)) AS u FROM b GROUP BY 1, 2)
SELECT category, sub_category, CAST(n_buyers AS BIGINT) AS n_buyers,
  {_cr('n_buyers', 'sum(n_buyers) OVER ()', 2)} AS buyer_ratio,
  {_r('q', 2)} AS avg_quantity, {_r('s', 0)} AS avg_sales, {_r('u', 0)} AS avg_unit_sales
FROM per ORDER BY buyer_ratio DESC, avg_sales DESC"""

def _side_sql(side: str, name: str) -> str:
    """Measures of one side of first and repeat orders, per sub-category."""
    rows = f"FILTER (WHERE side = '{side}')"
    return f"""{_cr(f'count(*) {rows}', f'sum(count(*) {rows}) OVER ()', 2)} AS {name}_ratio,
  {_r(f'avg(unit_sales) {rows}', 0)} AS {name}_unit_sales, {_r(f'avg(unit_profit) {rows}', 0)} AS {name}_unit_profit,
  {_r(f'avg(discount) {rows}', 2)} AS {name}_discount"""


FIRST_VS_REPEAT_ORDERS_SQL = _WITH_NET + f""", lowest AS (
  SELECT customer_id, min(order_id) AS first_id FROM net GROUP BY customer_id),
sided AS (
  SELECT category, sub_category, discount, CASE WHEN order_id = first_id THEN 'first' ELSE 'repeat' END AS side,
    round(sales / nullif(quantity, 0), 0) AS unit_sales, round(profit / nullif(quantity, 0), 0) AS unit_profit
  FROM net JOIN lowest USING (customer_id))
SELECT category, sub_category, {_side_sql('first', 'first')},
  {_side_sql('repeat', 'repeat')}
FROM sided GROUP BY category, sub_category ORDER BY category ASC, sub_category DESC"""

COHORT_RETENTION_SQL = _WITH_NET + """, c AS (
  SELECT customer_id, strftime(min(order_ts), '%Y-%m') AS cohort_month FROM order_lines GROUP BY 1)
SELECT c.cohort_month, strftime(n.order_ts, '%Y-%m') AS activity_month,
  CAST(count(DISTINCT n.customer_id) AS BIGINT) AS n_customers
FROM net n JOIN c ON n.customer_id = c.customer_id GROUP BY 1, 2 ORDER BY 1, 2"""

FIRST_PURCHASE_HOUR_WEEKDAY_SQL = _WITH_NET + """, f AS (
  SELECT customer_id, min(order_ts) AS ts FROM net GROUP BY 1)
SELECT CAST(hour(ts) AS INTEGER) AS hour,
  CAST(count(*) FILTER (WHERE isodow(ts) = 1) AS BIGINT) AS monday,
  CAST(count(*) FILTER (WHERE isodow(ts) = 2) AS BIGINT) AS tuesday,
  CAST(count(*) FILTER (WHERE isodow(ts) = 3) AS BIGINT) AS wednesday,
  CAST(count(*) FILTER (WHERE isodow(ts) = 4) AS BIGINT) AS thursday,
  CAST(count(*) FILTER (WHERE isodow(ts) = 5) AS BIGINT) AS friday,
  CAST(count(*) FILTER (WHERE isodow(ts) = 6) AS BIGINT) AS saturday,
  CAST(count(*) FILTER (WHERE isodow(ts) = 7) AS BIGINT) AS sunday
FROM f GROUP BY 1 ORDER BY 1"""

_SENS = "quantity / nullif(discount, 0)"

DISCOUNT_SENSITIVITY_BY_TIER_SQL = _WITH_TIERS + f"""SELECT t.tier, t.tier_order,
  {_r(f'avg({_SENS})', 2)} AS sensitivity
FROM tiers t LEFT JOIN net n ON n.customer_id = t.customer_id
GROUP BY t.tier, t.tier_order ORDER BY t.tier_order"""

DISCOUNT_SENSITIVITY_BY_SUBCATEGORY_SQL = _WITH_TIERS + f""", per AS (
  SELECT n.category, n.sub_category,
    {_r(f"avg({_SENS}) FILTER (WHERE t.tier = 'VIP')", 2)} AS sens_vip,
    {_r(f"avg({_SENS}) FILTER (WHERE t.tier = 'Gold')", 2)} AS sens_gold,
    {_r(f"avg({_SENS}) FILTER (WHERE t.tier = 'Silver')", 2)} AS sens_silver,
    {_r(f"avg({_SENS}) FILTER (WHERE t.tier = 'Bronze')", 2)} AS sens_bronze,
    {_r(f"avg({_SENS}) FILTER (WHERE t.tier = 'White')", 2)} AS sens_white
  FROM net n JOIN tiers t ON n.customer_id = t.customer_id GROUP BY 1, 2)
SELECT * FROM per ORDER BY sens_vip DESC NULLS LAST, sens_gold DESC NULLS LAST,
  sens_silver DESC NULLS LAST, sens_bronze DESC NULLS LAST, sens_white DESC NULLS LAST"""

DISCOUNT_SENSITIVITY_BY_SEGMENT_SQL = _WITH_TIERS + f"""SELECT t.tier, t.tier_order,
  {_r(f"avg({_SENS}) FILTER (WHERE n.segment = 'Consumer')", 2)} AS consumer,
  {_r(f"avg({_SENS}) FILTER (WHERE n.segment = 'Corporate')", 2)} AS corporate,
  {_r(f"avg({_SENS}) FILTER (WHERE n.segment = 'Home Office')", 2)} AS home_office
FROM tiers t LEFT JOIN net n ON n.customer_id = t.customer_id
GROUP BY t.tier, t.tier_order ORDER BY t.tier_order"""

DELIVERY_MODE_BY_TIER_SQL = _WITH_TIERS + f""", per AS (
  SELECT n.delivery_mode,
    count(*) FILTER (WHERE t.tier = 'VIP') AS n_vip, count(*) FILTER (WHERE t.tier = 'Gold') AS n_gold,
    count(*) FILTER (WHERE t.tier = 'Silver') AS n_silver, count(*) FILTER (WHERE t.tier = 'Bronze') AS n_bronze,
    count(*) FILTER (WHERE t.tier = 'White') AS n_white
  FROM net n JOIN tiers t ON n.customer_id = t.customer_id GROUP BY 1)
SELECT delivery_mode, CAST(n_vip AS BIGINT) AS n_vip, CAST(n_gold AS BIGINT) AS n_gold,
  CAST(n_silver AS BIGINT) AS n_silver, CAST(n_bronze AS BIGINT) AS n_bronze, CAST(n_white AS BIGINT) AS n_white,
  {_cr('n_vip', 'sum(n_vip) OVER ()', 2)} AS ratio_vip, {_cr('n_gold', 'sum(n_gold) OVER ()', 2)} AS ratio_gold,
  {_cr('n_silver', 'sum(n_silver) OVER ()', 2)} AS ratio_silver,
  {_cr('n_bronze', 'sum(n_bronze) OVER ()', 2)} AS ratio_bronze,
  {_cr('n_white', 'sum(n_white) OVER ()', 2)} AS ratio_white
FROM per"""

REPURCHASE_INTERVAL_BY_TIER_SQL = _WITH_TIERS + """, g AS (
  SELECT customer_id, date_diff('day', CAST(order_ts AS DATE),
           CAST(lead(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts) AS DATE)) AS gap
  FROM net)
SELECT t.tier, avg(CAST(g.gap AS DOUBLE)) AS avg_interval_days
FROM tiers t LEFT JOIN g ON g.customer_id = t.customer_id GROUP BY t.tier"""

ORDER_REPURCHASE_INTERVAL_BY_TIER_SQL = _WITH_TIERS + """, o AS (
  SELECT customer_id, order_id, min(CAST(order_ts AS DATE)) AS d FROM net GROUP BY 1, 2),
g AS (
  SELECT customer_id, date_diff('day', d, lead(d) OVER (PARTITION BY customer_id ORDER BY d, order_id)) AS gap
  FROM o)
SELECT t.tier, avg(CAST(g.gap AS DOUBLE)) AS avg_interval_days, CAST(count(g.gap) AS BIGINT) AS n_gaps
FROM tiers t LEFT JOIN g ON g.customer_id = t.customer_id GROUP BY t.tier"""

PROFIT_DISCOUNT_REGRESSION_SQL = _WITH_NET + """, l AS (
  SELECT CAST(discount AS DOUBLE) AS x, CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) AS y
  FROM net WHERE sales > 0 AND profit IS NOT NULL AND discount IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r_squared
FROM l"""

NET_ORDER_LINES_SQL = _WITH_NET + "SELECT * FROM net"

RETURNED_ORDERS_SQL = """SELECT order_id, min(logged_at) AS first_logged_at, CAST(count(*) AS BIGINT) AS n_logs
FROM order_returns GROUP BY order_id"""

_VALID_LINE = """order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
  AND product_id IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL AND quantity >= 0
  AND (discount IS NULL OR discount BETWEEN 0 AND 1)"""

ORDER_LINES_INGEST_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) AS rn
  FROM order_lines WHERE {_VALID_LINE}) WHERE rn = 1"""

MANAGERS_INGEST_SQL = """SELECT DISTINCT area, branch, sales_rep FROM managers
WHERE area IS NOT NULL AND branch IS NOT NULL"""

RFM_SCORE_SNAPSHOT_SQL = RFM_SCORES_SQL
CUSTOMER_GRADE_REPORT_SQL = GRADE_DISTRIBUTION_SQL
SALES_EDA_REPORT_SQL = REGION_SUMMARY_SQL
TIER_ACTION_REPORT_SQL = DISCOUNT_SENSITIVITY_BY_TIER_SQL

RETURNS_BY_REASON_SQL = """
WITH reasons AS (SELECT DISTINCT order_id, rtrim(lower(return_reason), ' ') AS reason FROM order_returns)
SELECT reason, category, sub_category, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
       CAST(sum(sales) AS DECIMAL(38,4)) AS sales
FROM order_lines JOIN reasons USING (order_id)
GROUP BY ALL
"""


def _scores_as_of(dates: str) -> str:
    """CTEs scoring customers at each date of the relation ``dates`` (column
    ``as_of``), from the orders placed and returns logged by then."""
    return f"""dates AS ({dates}),
known AS (
  SELECT d.as_of, l.* FROM dates d JOIN order_lines l ON CAST(l.order_ts AS DATE) <= d.as_of
  WHERE NOT EXISTS (SELECT 1 FROM order_returns r
                    WHERE r.order_id = l.order_id AND CAST(r.logged_at AS DATE) <= d.as_of)),
metrics AS (
  SELECT as_of, customer_id, max(order_ts) AS last_order_ts,
         CAST(date_diff('day', CAST(max(order_ts) AS DATE), as_of) AS INTEGER) AS recency,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(round(sum(sales), 2) AS DECIMAL(38,2)) AS monetary
  FROM known GROUP BY as_of, customer_id),
""" + _SCORES.replace("OVER (", "OVER (PARTITION BY as_of ").replace(
        "SELECT customer_id", "SELECT as_of, customer_id") + ",\n" + _TIERS


RFM_SCORES_AS_OF_SQL = f"""WITH {_scores_as_of("SELECT DATE '2019-12-31' AS as_of")}
SELECT customer_id, last_order_ts, recency, frequency, monetary,
  r_rank, f_rank, m_rank, r_score, f_score, m_score FROM scores"""

TIER_MIGRATION_SQL = f"""WITH {_scores_as_of("SELECT unnest([DATE '2019-12-31', DATE '2020-12-31']) AS as_of")}
SELECT o.tier AS old_tier, n.tier AS new_tier, CAST(count(*) AS BIGINT) AS n_customers
FROM tiers o JOIN tiers n ON o.customer_id = n.customer_id
WHERE o.as_of = DATE '2019-12-31' AND n.as_of = DATE '2020-12-31' GROUP BY 1, 2"""

_MONTH_ENDS = """SELECT last_day(CAST(m AS DATE)) AS as_of
  FROM range(DATE '2017-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) t(m)"""

CUSTOMER_TIER_HISTORY_SQL = f"""WITH {_scores_as_of(_MONTH_ENDS)},
marked AS (
  SELECT customer_id, tier, as_of,
    CASE WHEN tier = lag(tier) OVER w AND last_day(lag(as_of) OVER w + INTERVAL 1 DAY) = as_of
         THEN 0 ELSE 1 END AS starts
  FROM tiers WINDOW w AS (PARTITION BY customer_id ORDER BY as_of)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY as_of) AS run FROM marked)
SELECT customer_id, any_value(tier) AS tier, min(as_of) AS first_month_end, max(as_of) AS last_month_end
FROM runs GROUP BY customer_id, run"""

MONTHLY_SALES_REVISIONS_SQL = """WITH r AS (SELECT order_id, min(logged_at) AS logged_at FROM order_returns GROUP BY 1),
moves AS (
  SELECT strftime(order_ts, '%Y-%m') AS order_month, strftime(loaded_at, '%Y-%m') AS known_month,
         sales AS added, 0 AS removed FROM order_lines
  UNION ALL
  SELECT strftime(order_ts, '%Y-%m'), strftime(greatest(loaded_at, r.logged_at), '%Y-%m'), 0, sales
  FROM order_lines JOIN r USING (order_id)),
per AS (SELECT order_month, known_month, sum(added) AS a, sum(removed) AS d FROM moves GROUP BY 1, 2)
SELECT order_month, known_month, CAST(a AS DECIMAL(38,4)) AS sales_added, CAST(d AS DECIMAL(38,4)) AS sales_removed,
  CAST(sum(a - d) OVER (PARTITION BY order_month ORDER BY known_month) AS DECIMAL(38,4)) AS sales_known FROM per"""

DISCOUNT_PROFIT_BY_BAND_AND_REGION_SQL = _WITH_NET + """SELECT region,
  CASE WHEN discount < 0.10 THEN 'grp_1' WHEN discount < 0.25 THEN 'grp_2' WHEN discount < 0.40 THEN 'grp_3'
       WHEN discount < 0.55 THEN 'grp_4' WHEN discount < 0.70 THEN 'grp_5' ELSE 'grp_6' END AS discount_band,
  CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(sales) AS DECIMAL(38,4)) AS sales,
  CAST(sum(profit) AS DECIMAL(38,4)) AS profit,
  CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(sales) FILTER (WHERE profit IS NOT NULL) AS DOUBLE), 0) AS margin
FROM net GROUP BY 1, 2"""

RFM_WEIGHTED_GRADES_SQL = _WITH_TIERS + """, w AS (
  SELECT grade, 32 * r_score + 35 * f_score + 33 * m_score AS s FROM tiers),
g AS (
  SELECT CASE WHEN s >= 400 THEN 'vip' WHEN s >= 300 THEN 'excellent' WHEN s >= 200 THEN 'regular'
              WHEN s > 100 THEN 'new' ELSE 'dormant' END AS grade, 1 AS w, 0 AS u FROM w
  UNION ALL SELECT grade, 0, 1 FROM w)
SELECT grade, CAST(sum(w) AS BIGINT) AS n_weighted, CAST(sum(u) AS BIGINT) AS n_unweighted FROM g GROUP BY grade"""

UPSELL_TARGETS_SQL = _WITH_TIERS + """, o AS (
  SELECT customer_id, order_id, min(CAST(order_ts AS DATE)) AS d FROM net GROUP BY 1, 2),
g AS (
  SELECT customer_id, date_diff('day', d, lead(d) OVER (PARTITION BY customer_id ORDER BY d, order_id)) AS gap
  FROM o),
i AS (SELECT tier, avg(CAST(gap AS DOUBLE)) AS days FROM tiers LEFT JOIN g USING (customer_id) GROUP BY tier)
SELECT customer_id, tier,
  CASE tier WHEN 'White' THEN 'Bronze' WHEN 'Bronze' THEN 'Silver' WHEN 'Silver' THEN 'Gold' ELSE 'VIP' END AS next_tier,
  CAST(CASE tier WHEN 'White' THEN 4 WHEN 'Bronze' THEN 6 WHEN 'Silver' THEN 9 ELSE 12 END - total_score AS INTEGER)
    AS points_missing,
  CAST(last_order_ts AS DATE) + CAST(floor(days + 0.5) AS INTEGER) AS due_date
FROM tiers JOIN i USING (tier) WHERE tier <> 'VIP'"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _WITH_NET + """, h AS (SELECT DISTINCT order_id, product_id FROM net),
c AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, CAST(p.n AS BIGINT) AS n_orders, CAST(ca.n AS BIGINT) AS n_orders_a,
  CAST(cb.n AS BIGINT) AS n_orders_b,
  CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM net) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b"""

TIER_AT_PURCHASE_SQL = f"""WITH {_scores_as_of(_MONTH_ENDS)},
{_NET}
SELECT row_id, order_id, net.customer_id, order_ts, sales, tier
FROM net LEFT JOIN tiers ON tiers.customer_id = net.customer_id
  AND as_of = (SELECT max(d.as_of) FROM dates d WHERE d.as_of < CAST(order_ts AS DATE))"""

OPEN_RETURN_WINDOWS_SQL = """WITH o AS (
  SELECT l.bought, r.returned, l.sales
  FROM (SELECT order_id, CAST(min(order_ts) AS DATE) AS bought, sum(sales) AS sales FROM order_lines GROUP BY 1) l
  JOIN (SELECT order_id, CAST(min(logged_at) AS DATE) AS returned FROM order_returns GROUP BY 1) r USING (order_id)
  WHERE bought < returned),
days AS (SELECT CAST(unnest(range(min(bought), max(returned), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, CAST(count(bought) AS BIGINT) AS n_open, CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS sales_open
FROM days LEFT JOIN o ON day >= bought AND day < returned GROUP BY day"""

LATE_ARRIVAL_PROFILE_SQL = """WITH l AS (
  SELECT region, strftime(order_ts, '%Y-%m') AS order_month, order_id, CAST(order_ts AS DATE) AS placed,
    CAST(loaded_at AS DATE) AS loaded FROM order_lines),
r AS (SELECT order_id, CAST(min(logged_at) AS DATE) AS returned FROM order_returns GROUP BY 1),
loads AS (
  SELECT region, order_month, list_sort(list(date_diff('day', placed, loaded))) AS d FROM l GROUP BY 1, 2),
backs AS (
  SELECT region, order_month, list_sort(list(days)) AS d FROM (
    SELECT region, order_month, date_diff('day', min(placed), returned) AS days
    FROM l JOIN r USING (order_id) GROUP BY region, order_month, order_id, returned) GROUP BY 1, 2)
SELECT loads.region, loads.order_month, CAST(len(loads.d) AS BIGINT) AS n_lines,
""" + ",\n".join(
    [f"  CAST(loads.d[1 + (len(loads.d) - 1) * {p} // 100] AS INTEGER) AS load_p{p}" for p in (50, 90, 99)]
    + ["  CAST(coalesce(len(backs.d), 0) AS BIGINT) AS n_returns"]
    + [f"  CAST(backs.d[1 + (len(backs.d) - 1) * {p} // 100] AS INTEGER) AS return_p{p}" for p in (50, 90, 99)]
) + """
FROM loads LEFT JOIN backs ON loads.region IS NOT DISTINCT FROM backs.region AND loads.order_month = backs.order_month"""

SALES_CUBE_SQL = _WITH_NET + """SELECT grouping(region) = 1 AS all_regions, grouping(segment) = 1 AS all_segments,
  grouping(sub_category) = 1 AS all_sub_categories, region, segment, sub_category,
  CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(sum(sales) AS DECIMAL(38,4)) AS sales, CAST(sum(profit) AS DECIMAL(38,4)) AS profit
FROM net GROUP BY CUBE (region, segment, sub_category)"""

ROLLING_CUSTOMER_SALES_SQL = _WITH_NET + """, d AS (
  SELECT customer_id, CAST(order_ts AS DATE) AS order_date, sum(sales) AS sales FROM net GROUP BY 1, 2)
SELECT a.customer_id, a.order_date, CAST(a.sales AS DECIMAL(38,4)) AS sales,
  CAST(sum(b.sales) FILTER (WHERE b.order_date > a.order_date - 90) AS DECIMAL(38,4)) AS sales_90d,
  CAST(coalesce(sum(b.sales) FILTER (WHERE b.order_date <= a.order_date - 90), 0) AS DECIMAL(38,4)) AS sales_prior_90d
FROM d a JOIN d b ON a.customer_id = b.customer_id AND b.order_date BETWEEN a.order_date - 179 AND a.order_date
GROUP BY a.customer_id, a.order_date, a.sales"""

EVENT_FUNNEL_SQL = """WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL),
s1 AS (SELECT DISTINCT user_id, ts AS start, ts FROM e WHERE event_type = 'signup'),
s2 AS (SELECT DISTINCT user_id, start, e.ts FROM s1 JOIN e USING (user_id)
       WHERE event_type = 'view' AND e.ts > s1.ts AND e.ts <= start + INTERVAL 24 HOUR),
s3 AS (SELECT DISTINCT user_id, start, e.ts FROM s2 JOIN e USING (user_id)
       WHERE event_type = 'click' AND e.ts > s2.ts AND e.ts <= start + INTERVAL 24 HOUR),
s4 AS (SELECT DISTINCT user_id, start, e.ts FROM s3 JOIN e USING (user_id)
       WHERE event_type = 'purchase' AND e.ts > s3.ts AND e.ts <= start + INTERVAL 24 HOUR)
SELECT CAST(1 AS INTEGER) AS step, 'signup' AS event_type, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users FROM s1
UNION ALL SELECT 2, 'view', count(DISTINCT user_id) FROM s2
UNION ALL SELECT 3, 'click', count(DISTINCT user_id) FROM s3
UNION ALL SELECT 4, 'purchase', count(DISTINCT user_id) FROM s4"""

FEED_QUALITY_REPORT_SQL = """WITH areas AS (SELECT DISTINCT area FROM managers WHERE area IS NOT NULL),
strange AS (
  SELECT lower(rtrim(region)) IN (SELECT lower(rtrim(area)) FROM areas) AS variant
  FROM order_lines WHERE region IS NOT NULL AND region NOT IN (SELECT area FROM areas)),
found AS (
  SELECT 'order_lines' AS table_name, 'null_segment' AS check_name, count(*) FILTER (WHERE segment IS NULL) AS n FROM order_lines
  UNION ALL SELECT 'order_lines', 'null_region', count(*) FILTER (WHERE region IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines', 'null_discount', count(*) FILTER (WHERE discount IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines', 'null_profit', count(*) FILTER (WHERE profit IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines', 'null_delivery_mode', count(*) FILTER (WHERE delivery_mode IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines', 'repeated_line', count(*) - count(DISTINCT row_id) FROM order_lines
  UNION ALL SELECT 'order_lines', 'region_variant', count(*) FILTER (WHERE variant) FROM strange
  UNION ALL SELECT 'order_lines', 'unknown_region', count(*) FILTER (WHERE NOT variant) FROM strange
  UNION ALL SELECT 'order_lines', 'unsteady_customer', count(*) FROM order_lines WHERE customer_id IN (
    SELECT customer_id FROM order_lines GROUP BY 1 HAVING count(DISTINCT segment) > 1)
  UNION ALL SELECT 'order_lines', 'unsteady_product', count(*) FROM order_lines WHERE product_id IN (
    SELECT product_id FROM order_lines GROUP BY 1 HAVING count(DISTINCT (category, sub_category, product_name)) > 1)
  UNION ALL SELECT 'order_returns', 'repeated_return', count(*) - count(DISTINCT order_id) FROM order_returns
  UNION ALL SELECT 'order_returns', 'unmatched_return', count(*) FROM order_returns WHERE order_id NOT IN (SELECT order_id FROM order_lines))
SELECT table_name, check_name, CAST(n AS BIGINT) AS n_rows,
  CASE table_name WHEN 'order_lines' THEN (SELECT count(*) FROM order_lines) ELSE (SELECT count(*) FROM order_returns) END AS n_checked
FROM found"""

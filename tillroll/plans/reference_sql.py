"""Reference SQL (DuckDB dialect) that states what each query returns.

The tables are visible under their own names: ``receipts``, ``receipt_items``. These texts
are an independent restatement of the queries used to test them; they use DuckDB's own
date, rounding and string functions, not Spark's. Months are 20 and ties are broken as the
library breaks them (measure, then name ascending with nulls last).
"""


def _purchase_ctes(receipts: str) -> str:
    """Anchor, month age and recent purchases (20 months) over the named receipts relation."""
    return """
anchor AS (
  SELECT max(RECEIPT_PURCHASE_DATE) AS MAX_DATE FROM {receipts}
  WHERE RECEIPT_ID IN (SELECT REWARDS_RECEIPT_ID FROM receipt_items)
),
clock AS (
  SELECT r.RECEIPT_ID, r.USER_ID, r.STORE_NAME, r.STORE_CITY, r.STORE_STATE,
         r.RECEIPT_PURCHASE_DATE, r.RECEIPT_TOTAL, r.RECEIPT_ITEM_COUNT, anchor.MAX_DATE,
         timezone('UTC', r.RECEIPT_PURCHASE_DATE) AS d, timezone('UTC', anchor.MAX_DATE) AS a
  FROM {receipts} r CROSS JOIN anchor
),
aged AS (
  SELECT * EXCLUDE (d, a),
         round(round(date_diff('month', d, a) + CASE
           WHEN day(a) = day(d) OR (a::DATE = last_day(a) AND d::DATE = last_day(d)) THEN 0
           ELSE (date_diff('second', date_trunc('month', a), a)
                 - date_diff('second', date_trunc('month', d), d)) / 2678400.0 END, 8)) AS DATE_DIFF
  FROM clock
),
purchases AS (
  SELECT g.RECEIPT_ID, g.USER_ID, g.STORE_NAME, g.STORE_CITY,
         coalesce(g.STORE_STATE, 'Other') AS STORE_STATE, g.RECEIPT_PURCHASE_DATE,
         g.RECEIPT_TOTAL, g.RECEIPT_ITEM_COUNT, i.RECEIPT_DESCRIPTION, i.QUANTITY,
         i.ITEM_PRICE, i.DISCOUNTED_PRICE, i.BRAND,
         coalesce(string_split(rtrim(coalesce(i.CATEGORY, 'Other'), '|'), '|')[2],
                  rtrim(coalesce(i.CATEGORY, 'Other'), '|')) AS SUB_CATEGORY,
         g.DATE_DIFF
  FROM aged g JOIN receipt_items i ON g.RECEIPT_ID = i.REWARDS_RECEIPT_ID
  WHERE g.DATE_DIFF <= 20
)""".format(receipts=receipts)


_PURCHASES_CTES = _purchase_ctes("receipts")

_STATE_STORE_REVENUE_CTE = """,
state_store_revenue AS (
  SELECT STORE_STATE, STORE_NAME, sum(round_even(ITEM_PRICE, 0) + 0.0) AS TOTAL_REVENUE
  FROM purchases GROUP BY STORE_STATE, STORE_NAME
)"""

_STORE_SUBCATEGORY_SALES_CTE = """,
store_subcategory_sales AS (
  SELECT STORE_NAME, SUB_CATEGORY,
         sum(round_even(ITEM_PRICE, 0) + 0.0) AS INDIVIDUAL_ITEM_TOTAL_PRICE,
         sum(round_even(DISCOUNTED_PRICE, 0) + 0.0) AS INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE
  FROM purchases GROUP BY STORE_NAME, SUB_CATEGORY
)"""

_STORE_REVENUE_CTE = """,
store_revenue AS (
  SELECT STORE_NAME, sum(round_even(DISCOUNTED_PRICE, 0) + 0.0) AS TOTAL_REVENUE
  FROM purchases GROUP BY STORE_NAME
)"""

_CUSTOMER_COUNTS_CTE = """,
customer_counts AS (
  SELECT STORE_STATE, RECEIPT_DESCRIPTION, count(DISTINCT USER_ID) AS CUSTOMER_COUNT
  FROM purchases GROUP BY STORE_STATE, RECEIPT_DESCRIPTION
)"""

_BEST_LEAST_CTE = """,
ranked_stores AS (
  SELECT *,
    row_number() OVER (PARTITION BY STORE_STATE
                       ORDER BY TOTAL_REVENUE DESC NULLS LAST, STORE_NAME ASC NULLS LAST) AS best_rank,
    row_number() OVER (PARTITION BY STORE_STATE
                       ORDER BY TOTAL_REVENUE ASC NULLS FIRST, STORE_NAME ASC NULLS LAST) AS least_rank
  FROM state_store_revenue
)"""

_TOP_SUBCATEGORIES_CTE = """,
top_subcategories AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY STORE_NAME
      ORDER BY INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE DESC NULLS LAST,
               SUB_CATEGORY ASC NULLS LAST) AS k
    FROM store_subcategory_sales) WHERE k <= 5
)"""

_RANKED_ITEMS_CTE = """,
ranked_items AS (
  SELECT *, row_number() OVER (PARTITION BY STORE_STATE
                               ORDER BY CUSTOMER_COUNT DESC, RECEIPT_DESCRIPTION ASC NULLS LAST) AS k
  FROM customer_counts
)"""

_WITH = "WITH " + _PURCHASES_CTES

RECENT_PURCHASES_SQL = _WITH + """
SELECT * EXCLUDE (DATE_DIFF) FROM purchases"""

LATEST_PURCHASE_DATE_SQL = _WITH + """
SELECT MAX_DATE FROM anchor"""

PURCHASE_AGE_MONTHS_SQL = _WITH + """
SELECT RECEIPT_ID, RECEIPT_PURCHASE_DATE, MAX_DATE, DATE_DIFF FROM aged"""

FILTER_RECENT_MONTHS_SQL = _WITH + """
SELECT RECEIPT_ID, USER_ID, STORE_NAME, STORE_CITY, STORE_STATE, RECEIPT_PURCHASE_DATE,
       RECEIPT_TOTAL, RECEIPT_ITEM_COUNT, DATE_DIFF
FROM aged WHERE DATE_DIFF <= 20"""

JOIN_RECEIPT_ITEMS_SQL = """
SELECT r.RECEIPT_ID, r.USER_ID, r.STORE_NAME, r.STORE_CITY, r.STORE_STATE,
       r.RECEIPT_PURCHASE_DATE, r.RECEIPT_TOTAL, r.RECEIPT_ITEM_COUNT, i.RECEIPT_DESCRIPTION,
       i.QUANTITY, i.ITEM_PRICE, i.DISCOUNTED_PRICE, i.BRAND, i.CATEGORY
FROM receipts r JOIN receipt_items i ON r.RECEIPT_ID = i.REWARDS_RECEIPT_ID"""

PROJECT_RECEIPTS_SQL = """
SELECT RECEIPT_ID, USER_ID, STORE_NAME, STORE_CITY, STORE_STATE, RECEIPT_PURCHASE_DATE,
       RECEIPT_TOTAL, RECEIPT_ITEM_COUNT
FROM receipts"""

PROJECT_ITEMS_SQL = """
SELECT REWARDS_RECEIPT_ID, RECEIPT_DESCRIPTION, QUANTITY, ITEM_PRICE, DISCOUNTED_PRICE, BRAND,
       CATEGORY
FROM receipt_items"""

FILL_STATE_SQL = """
SELECT RECEIPT_ID, USER_ID, STORE_NAME, STORE_CITY, coalesce(STORE_STATE, 'Other') AS STORE_STATE,
       RECEIPT_PURCHASE_DATE, RECEIPT_TOTAL, RECEIPT_ITEM_COUNT
FROM receipts"""

FILL_CATEGORY_SQL = """
SELECT REWARDS_RECEIPT_ID, ITEM_INDEX, RECEIPT_DESCRIPTION, QUANTITY, ITEM_PRICE,
       DISCOUNTED_PRICE, BRAND, coalesce(CATEGORY, 'Other') AS CATEGORY
FROM receipt_items"""

DERIVE_SUBCATEGORY_SQL = """
SELECT REWARDS_RECEIPT_ID, ITEM_INDEX, CATEGORY,
       coalesce(string_split(rtrim(coalesce(CATEGORY, 'Other'), '|'), '|')[2],
                rtrim(coalesce(CATEGORY, 'Other'), '|')) AS SUB_CATEGORY
FROM receipt_items"""

ROUND_PRICE_HALF_EVEN_SQL = """
SELECT REWARDS_RECEIPT_ID, ITEM_INDEX, ITEM_PRICE, round_even(ITEM_PRICE, 0) + 0.0 AS ITEM_PRICE_ROUNDED,
       DISCOUNTED_PRICE, round_even(DISCOUNTED_PRICE, 0) + 0.0 AS DISCOUNTED_PRICE_ROUNDED
FROM receipt_items"""

AGG_STATE_STORE_REVENUE_SQL = _WITH + _STATE_STORE_REVENUE_CTE + """
SELECT * FROM state_store_revenue"""

AGG_STORE_SUBCATEGORY_SALES_SQL = _WITH + _STORE_SUBCATEGORY_SALES_CTE + """
SELECT * FROM store_subcategory_sales"""

AGG_STORE_REVENUE_SQL = _WITH + _STORE_REVENUE_CTE + """
SELECT * FROM store_revenue"""

AGG_DISTINCT_CUSTOMERS_SQL = _WITH + _CUSTOMER_COUNTS_CTE + """
SELECT * FROM customer_counts"""

DROP_RENAME_COLUMNS_SQL = _WITH + _STATE_STORE_REVENUE_CTE + """
SELECT STORE_STATE, STORE_NAME AS BEST_SELLING_STORE, TOTAL_REVENUE FROM state_store_revenue"""

BEST_STORE_BY_STATE_SQL = _WITH + _STATE_STORE_REVENUE_CTE + _BEST_LEAST_CTE + """
SELECT STORE_STATE, STORE_NAME AS BEST_SELLING_STORE, TOTAL_REVENUE
FROM ranked_stores WHERE best_rank = 1"""

LEAST_STORE_BY_STATE_SQL = _WITH + _STATE_STORE_REVENUE_CTE + _BEST_LEAST_CTE + """
SELECT STORE_STATE, STORE_NAME AS LEAST_SELLING_STORE, TOTAL_REVENUE
FROM ranked_stores WHERE least_rank = 1"""

STORE_PERFORMANCE_SQL = _WITH + _STATE_STORE_REVENUE_CTE + _BEST_LEAST_CTE + """
SELECT STORE_STATE, 'best' AS KIND, STORE_NAME, TOTAL_REVENUE FROM ranked_stores WHERE best_rank = 1
UNION ALL
SELECT STORE_STATE, 'least' AS KIND, STORE_NAME, TOTAL_REVENUE FROM ranked_stores WHERE least_rank = 1"""

STORE_REVENUE_RANKING_SQL = _WITH + _STATE_STORE_REVENUE_CTE + """
SELECT STORE_STATE, STORE_NAME, TOTAL_REVENUE,
       rank() OVER (PARTITION BY STORE_STATE ORDER BY TOTAL_REVENUE DESC NULLS LAST) AS RANK_IN_STATE,
       count(*) OVER (PARTITION BY STORE_STATE) AS STORES_IN_STATE
FROM state_store_revenue"""

STORE_PERFORMANCE_BY_HORIZON_SQL = """
WITH anchor AS (
  SELECT max(RECEIPT_PURCHASE_DATE) AS MAX_DATE FROM receipts
  WHERE RECEIPT_ID IN (SELECT REWARDS_RECEIPT_ID FROM receipt_items)
),
clock AS (
  SELECT r.RECEIPT_ID, r.STORE_NAME, coalesce(r.STORE_STATE, 'Other') AS STORE_STATE,
         timezone('UTC', r.RECEIPT_PURCHASE_DATE) AS d, timezone('UTC', anchor.MAX_DATE) AS a
  FROM receipts r CROSS JOIN anchor
),
aged AS (
  SELECT RECEIPT_ID, STORE_NAME, STORE_STATE,
         round(round(date_diff('month', d, a) + CASE
           WHEN day(a) = day(d) OR (a::DATE = last_day(a) AND d::DATE = last_day(d)) THEN 0
           ELSE (date_diff('second', date_trunc('month', a), a)
                 - date_diff('second', date_trunc('month', d), d)) / 2678400.0 END, 8)) AS DATE_DIFF
  FROM clock
),
revenue AS (
  SELECT h.MONTHS, g.STORE_STATE, g.STORE_NAME, sum(round_even(i.ITEM_PRICE, 0) + 0.0) AS TOTAL_REVENUE
  FROM aged g JOIN receipt_items i ON g.RECEIPT_ID = i.REWARDS_RECEIPT_ID
  JOIN (VALUES (7), (10), (20), (31)) h(MONTHS) ON g.DATE_DIFF <= h.MONTHS
  GROUP BY h.MONTHS, g.STORE_STATE, g.STORE_NAME
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY MONTHS, STORE_STATE
                       ORDER BY TOTAL_REVENUE DESC NULLS LAST, STORE_NAME ASC NULLS LAST) AS best_rank,
    row_number() OVER (PARTITION BY MONTHS, STORE_STATE
                       ORDER BY TOTAL_REVENUE ASC NULLS FIRST, STORE_NAME ASC NULLS LAST) AS least_rank
  FROM revenue
)
SELECT MONTHS::INTEGER AS MONTHS, STORE_STATE, 'best' AS KIND, STORE_NAME, TOTAL_REVENUE
FROM ranked WHERE best_rank = 1
UNION ALL
SELECT MONTHS::INTEGER AS MONTHS, STORE_STATE, 'least' AS KIND, STORE_NAME, TOTAL_REVENUE
FROM ranked WHERE least_rank = 1"""

TOP_SUBCATEGORIES_BY_STORE_SQL = _WITH + _STORE_SUBCATEGORY_SALES_CTE + _TOP_SUBCATEGORIES_CTE + """
SELECT * EXCLUDE (k) FROM top_subcategories"""

JOIN_STORE_TOTALS_SQL = (
    _WITH + _STORE_SUBCATEGORY_SALES_CTE + _TOP_SUBCATEGORIES_CTE + _STORE_REVENUE_CTE + """
SELECT t.STORE_NAME, t.SUB_CATEGORY, t.INDIVIDUAL_ITEM_TOTAL_PRICE,
       t.INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE, s.TOTAL_REVENUE
FROM top_subcategories t JOIN store_revenue s ON t.STORE_NAME = s.STORE_NAME"""
)

SUBCATEGORY_CONTRIBUTION_SQL = (
    _WITH + _STORE_SUBCATEGORY_SALES_CTE + _TOP_SUBCATEGORIES_CTE + _STORE_REVENUE_CTE + """
SELECT t.STORE_NAME, t.SUB_CATEGORY, t.INDIVIDUAL_ITEM_TOTAL_PRICE, s.TOTAL_REVENUE,
       floor(t.INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE * 100 / nullif(s.TOTAL_REVENUE, 0))::BIGINT
         AS REVENUE_CONTRIBUTION_BY_PCT
FROM top_subcategories t JOIN store_revenue s ON t.STORE_NAME = s.STORE_NAME"""
)

CONTRIBUTION_PERCENT_SQL = _WITH + _STORE_SUBCATEGORY_SALES_CTE + _STORE_REVENUE_CTE + """
SELECT t.STORE_NAME, t.SUB_CATEGORY, t.INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE AS PART,
       s.TOTAL_REVENUE AS TOTAL,
       floor(t.INDIVIDUAL_ITEM_TOTAL_SALE_DISCOUNTED_PRICE * 100 / nullif(s.TOTAL_REVENUE, 0))::BIGINT
         AS REVENUE_CONTRIBUTION_BY_PCT
FROM store_subcategory_sales t JOIN store_revenue s ON t.STORE_NAME = s.STORE_NAME"""

TOP_ITEM_BY_STATE_SQL = _WITH + _CUSTOMER_COUNTS_CTE + _RANKED_ITEMS_CTE + """
SELECT STORE_STATE, RECEIPT_DESCRIPTION, CUSTOMER_COUNT FROM ranked_items WHERE k = 1"""

TOP_ITEMS_BY_STATE_K_SQL = _WITH + _CUSTOMER_COUNTS_CTE + _RANKED_ITEMS_CTE + """
SELECT STORE_STATE, RECEIPT_DESCRIPTION, CUSTOMER_COUNT FROM ranked_items WHERE k <= 5"""

SORT_BY_CUSTOMER_COUNT_SQL = _WITH + _CUSTOMER_COUNTS_CTE + """
SELECT * FROM customer_counts
ORDER BY CUSTOMER_COUNT DESC, STORE_STATE ASC NULLS LAST, RECEIPT_DESCRIPTION ASC NULLS LAST"""

LIMIT_PREVIEW_SQL = SORT_BY_CUSTOMER_COUNT_SQL + """
LIMIT 20"""

ALL_REPORTS_ROW_COUNTS_SQL = (
    _WITH + _STATE_STORE_REVENUE_CTE + _STORE_SUBCATEGORY_SALES_CTE + _TOP_SUBCATEGORIES_CTE
    + _CUSTOMER_COUNTS_CTE + """
SELECT '1' AS OUTPUT, count(DISTINCT STORE_STATE) AS ROWS FROM state_store_revenue
UNION ALL SELECT '2', count(DISTINCT STORE_STATE) FROM state_store_revenue
UNION ALL SELECT '3', count(*) FROM top_subcategories WHERE STORE_NAME IS NOT NULL
UNION ALL SELECT '4', count(DISTINCT STORE_STATE) FROM customer_counts"""
)

# Latest version of every receipt by scan time, ties by the other columns.
RECEIPTS_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY RECEIPT_ID
    ORDER BY SCANNED_AT DESC NULLS LAST, RECEIPT_STATUS ASC NULLS LAST, RECEIPT_TOTAL ASC NULLS LAST,
             RECEIPT_PURCHASE_DATE ASC NULLS LAST, USER_ID ASC NULLS LAST, STORE_NAME ASC NULLS LAST,
             STORE_CITY ASC NULLS LAST, STORE_STATE ASC NULLS LAST, RECEIPT_ITEM_COUNT ASC NULLS LAST) AS k
  FROM receipts) WHERE k = 1"""

# Report 1 over latest receipt versions with trimmed, upper-cased store names and states.
STORE_PERFORMANCE_NORMALIZED_SQL = (
    "WITH latest_receipts AS (" + RECEIPTS_LATEST_VERSION_SQL + """
),
normalized_receipts AS (
  SELECT * EXCLUDE (STORE_NAME, STORE_STATE),
         nullif(upper(trim(STORE_NAME)), '') AS STORE_NAME,
         nullif(upper(trim(STORE_STATE)), '') AS STORE_STATE
  FROM latest_receipts
),""" + _purchase_ctes("normalized_receipts") + _STATE_STORE_REVENUE_CTE + _BEST_LEAST_CTE + """
SELECT STORE_STATE, 'best' AS KIND, STORE_NAME, TOTAL_REVENUE FROM ranked_stores WHERE best_rank = 1
UNION ALL
SELECT STORE_STATE, 'least' AS KIND, STORE_NAME, TOTAL_REVENUE FROM ranked_stores WHERE least_rank = 1"""
)

# Arrival delay of receipt rows per state (late: scanned more than 30 days after purchase).
LATE_RECEIPTS_BY_STATE_SQL = """
WITH d AS (
  SELECT coalesce(STORE_STATE, 'Other') AS STORE_STATE,
         (epoch_us(SCANNED_AT) - epoch_us(RECEIPT_PURCHASE_DATE)) / 86400000000.0 AS DELAY_DAYS
  FROM receipts WHERE RECEIPT_PURCHASE_DATE IS NOT NULL
)
SELECT STORE_STATE, count(*) AS RECEIPTS, count(*) FILTER (WHERE DELAY_DAYS > 30) AS LATE_RECEIPTS,
       (count(*) FILTER (WHERE DELAY_DAYS > 30)) / count(*)::DOUBLE AS LATE_SHARE,
       max(DELAY_DAYS) AS MAX_DELAY_DAYS
FROM d GROUP BY STORE_STATE"""

# Receipt ids with a problem, each from its own plain query.
RECEIPT_AUDIT_SQL = """
WITH r AS (SELECT RECEIPT_ID, count(*) AS n FROM receipts GROUP BY 1),
l AS (SELECT REWARDS_RECEIPT_ID AS id, count(*) AS n, count(DISTINCT ITEM_INDEX) AS d FROM receipt_items GROUP BY 1),
ids AS (
  SELECT coalesce(RECEIPT_ID, id) AS RECEIPT_ID, coalesce(r.n, 0)::BIGINT AS RECEIPT_ROWS,
         coalesce(l.n, 0)::BIGINT AS LINE_ROWS, coalesce(d, 0)::BIGINT AS LINES
  FROM r FULL JOIN l ON RECEIPT_ID = id)
SELECT RECEIPT_ID, PROBLEM, RECEIPT_ROWS, LINE_ROWS, LINES FROM (
  SELECT 'no_receipt' AS PROBLEM, * FROM ids WHERE RECEIPT_ROWS = 0
  UNION ALL SELECT 'no_lines', * FROM ids WHERE LINE_ROWS = 0
  UNION ALL SELECT 'repeated_receipt', * FROM ids WHERE RECEIPT_ROWS > 1
  UNION ALL SELECT 'repeated_line', * FROM ids WHERE LINE_ROWS > LINES
  UNION ALL SELECT 'item_count', * FROM ids WHERE RECEIPT_ROWS > 0 AND LINE_ROWS > 0 AND EXISTS (
    SELECT 1 FROM receipts x WHERE x.RECEIPT_ID = ids.RECEIPT_ID AND x.RECEIPT_ITEM_COUNT <> ids.LINES))"""

# Most bought item per state, with spellings folded before counting.
TOP_ITEM_BY_STATE_NORMALIZED_SQL = _WITH + """,
folded AS (
  SELECT STORE_STATE, replace(replace(upper(rtrim(RECEIPT_DESCRIPTION, ' ')), '0', 'O'), '1', 'I') AS item,
         count(DISTINCT USER_ID) AS customers
  FROM purchases GROUP BY ALL
)
SELECT STORE_STATE, item AS RECEIPT_DESCRIPTION, customers AS CUSTOMER_COUNT, items AS ITEMS_IN_STATE FROM (
  SELECT *, count(*) OVER (PARTITION BY STORE_STATE) AS items,
         row_number() OVER (PARTITION BY STORE_STATE ORDER BY customers DESC, item ASC NULLS LAST) AS place
  FROM folded) WHERE place = 1"""

# Items that share at least five baskets.
ITEMS_BOUGHT_TOGETHER_SQL = _WITH + """,
basket AS (SELECT DISTINCT RECEIPT_ID AS id, RECEIPT_DESCRIPTION AS item FROM purchases WHERE item IS NOT NULL),
held AS (SELECT item, count(*) AS n FROM basket GROUP BY item),
pair AS (
  SELECT x.item AS ITEM, y.item AS WITH_ITEM, count(*) AS BASKETS
  FROM basket x JOIN basket y ON x.id = y.id AND x.item <> y.item GROUP BY ALL HAVING count(*) >= 5
)
SELECT pair.ITEM, WITH_ITEM, BASKETS, BASKETS / a.n AS CONFIDENCE,
       (BASKETS / a.n) / (b.n / (SELECT count(DISTINCT id) FROM basket)) AS LIFT
FROM pair JOIN held a ON a.item = pair.ITEM JOIN held b ON b.item = WITH_ITEM"""


_LONG_WITH = _WITH.replace("DATE_DIFF <= 20", "DATE_DIFF <= 31")

# Clusters of store names, from the edit distances of all pairs of names.
STORE_NAME_CLUSTERS_SQL = """
WITH RECURSIVE spelled AS (
  SELECT DISTINCT STORE_NAME, upper(trim(STORE_NAME, ' ')) AS name, RECEIPT_ID FROM receipts
  WHERE STORE_NAME IS NOT NULL AND trim(STORE_NAME, ' ') <> ''
),
held AS (SELECT name, count(DISTINCT RECEIPT_ID) AS n FROM spelled GROUP BY name),
link AS (SELECT a.name AS a, b.name AS b FROM held a, held b WHERE levenshtein(a.name, b.name) = 1),
reach AS (SELECT name AS a, name AS b FROM held UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
named AS (
  SELECT a AS name, first(b ORDER BY n DESC, b) AS CLUSTER_NAME, count(*) AS NAMES FROM reach JOIN held ON held.name = b GROUP BY a),
counted AS (
  SELECT CLUSTER_NAME, count(DISTINCT RECEIPT_ID) AS RECEIPTS FROM spelled JOIN named USING (name) GROUP BY CLUSTER_NAME)
SELECT DISTINCT STORE_NAME, CLUSTER_NAME, NAMES, RECEIPTS FROM spelled JOIN named USING (name) JOIN counted USING (CLUSTER_NAME)"""

# Receipts with the basket of one bought up to a week before; baskets are compared as texts.
DUPLICATE_RECEIPT_CLAIMS_SQL = """
WITH entry AS (
  SELECT REWARDS_RECEIPT_ID AS id, replace(replace(upper(rtrim(RECEIPT_DESCRIPTION, ' ')), '0', 'O'), '1', 'I') AS item,
         ITEM_PRICE AS price, count(DISTINCT ITEM_INDEX) AS n
  FROM receipt_items GROUP BY ALL),
basket AS (
  SELECT id, sum(n)::BIGINT AS LINES, list(row(item, price, n)::VARCHAR ORDER BY item, price) AS entries FROM entry GROUP BY id),
head AS (SELECT RECEIPT_ID AS id, min(RECEIPT_PURCHASE_DATE) AS t FROM receipts GROUP BY 1 HAVING t IS NOT NULL),
placed AS (
  SELECT id, LINES, t, lag(id) OVER w AS before, lag(t) OVER w AS earlier
  FROM head JOIN basket USING (id) WINDOW w AS (PARTITION BY entries ORDER BY t, id))
SELECT id AS RECEIPT_ID, before AS EARLIER_RECEIPT_ID, LINES,
       EXISTS (SELECT 1 FROM receipts a JOIN receipts b ON a.USER_ID = b.USER_ID
               WHERE a.RECEIPT_ID = placed.id AND b.RECEIPT_ID = placed.before) AS SAME_CUSTOMER,
       EXISTS (SELECT 1 FROM receipts a JOIN receipts b ON upper(trim(a.STORE_NAME, ' ')) = upper(trim(b.STORE_NAME, ' '))
               WHERE a.RECEIPT_ID = placed.id AND b.RECEIPT_ID = placed.before) AS SAME_STORE
FROM placed WHERE epoch_us(t) - epoch_us(earlier) <= 604800000000"""

# Prices per unit by store, item and day, each looking for its latest earlier day.
ITEM_PRICE_CHANGES_SQL = _LONG_WITH + """,
daily AS (
  SELECT STORE_STATE, STORE_NAME, RECEIPT_DESCRIPTION, timezone('UTC', RECEIPT_PURCHASE_DATE)::DATE AS PURCHASE_DAY,
         avg(ITEM_PRICE / QUANTITY) AS PRICE
  FROM purchases WHERE STORE_NAME IS NOT NULL AND RECEIPT_DESCRIPTION IS NOT NULL AND ITEM_PRICE > 0 AND QUANTITY > 0
  GROUP BY ALL)
SELECT n.*, p.PURCHASE_DAY AS PREVIOUS_DAY, p.PRICE AS PREVIOUS_PRICE, n.PRICE / p.PRICE AS RATIO
FROM daily n ASOF JOIN daily p
  ON n.STORE_STATE = p.STORE_STATE AND n.STORE_NAME = p.STORE_NAME AND n.RECEIPT_DESCRIPTION = p.RECEIPT_DESCRIPTION
 AND n.PURCHASE_DAY > p.PURCHASE_DAY"""

# Customers who left one brand and took up another, from the last six months and the six before.
BRAND_SWITCHING_SQL = _WITH.replace("DATE_DIFF <= 20", "DATE_DIFF <= 12") + """,
bought AS (
  SELECT DISTINCT USER_ID, SUB_CATEGORY, upper(trim(BRAND, ' ')) AS brand, DATE_DIFF <= 6 AS later
  FROM purchases WHERE USER_ID IS NOT NULL AND trim(BRAND, ' ') <> ''),
lost AS (SELECT USER_ID, SUB_CATEGORY, brand FROM bought WHERE NOT later EXCEPT SELECT USER_ID, SUB_CATEGORY, brand FROM bought WHERE later),
won AS (SELECT USER_ID, SUB_CATEGORY, brand FROM bought WHERE later EXCEPT SELECT USER_ID, SUB_CATEGORY, brand FROM bought WHERE NOT later),
earlier AS (SELECT SUB_CATEGORY, brand, count(*) AS n FROM bought WHERE NOT later GROUP BY ALL)
SELECT SUB_CATEGORY, FROM_BRAND, TO_BRAND, CUSTOMERS, CUSTOMERS / n AS SHARE FROM (
  SELECT lost.SUB_CATEGORY, lost.brand AS FROM_BRAND, won.brand AS TO_BRAND, count(*) AS CUSTOMERS
  FROM lost JOIN won ON lost.USER_ID = won.USER_ID AND lost.SUB_CATEGORY = won.SUB_CATEGORY GROUP BY ALL)
JOIN earlier USING (SUB_CATEGORY) WHERE brand = FROM_BRAND"""

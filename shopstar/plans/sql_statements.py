"""Plain-SQL statements of what the sales-mart jobs compute.

Each constant is standalone SQL over the input tables (``order_lines``,
``product_sheet``, ``sku_dimension``, ``date_dimension``) registered as
views, written for DuckDB.  The test suite runs them beside the Spark jobs
and compares results; they document the rules in a second, independent form.
Rounding half away from zero of averages is done with integer arithmetic,
as in the jobs.
"""

# Valid export rows mapped to the line table, then the latest copy per line key.
CONFORMED_LINES = """
SELECT order_id, customer_id, order_date, sku_id, sales, quantity, return_q,
       net_sales, shipping_fee, total, source_file, source_row
FROM (
  SELECT order_id, customer AS customer_id, CAST(order_date AS DATE) AS order_date, sku_id,
         CAST(round(sales) AS INTEGER) AS sales,
         CAST(quantity AS SMALLINT) AS quantity,
         CAST(returned_quantity AS SMALLINT) AS return_q,
         CAST(round(net_sales) AS INTEGER) AS net_sales,
         CAST(round(shipping_fee) AS INTEGER) AS shipping_fee,
         CAST(round(total) AS INTEGER) AS total,
         file_name AS source_file, CAST(row_no AS INTEGER) AS source_row,
         row_number() OVER (
           PARTITION BY order_id, customer, CAST(order_date AS DATE), sku_id
           ORDER BY exported_at DESC, file_name DESC, row_no DESC) AS pick
  FROM order_lines
  WHERE order_id IS NOT NULL AND customer IS NOT NULL AND order_date IS NOT NULL
    AND sku_id IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL
    AND returned_quantity IS NOT NULL AND net_sales IS NOT NULL
    AND shipping_fee IS NOT NULL AND total IS NOT NULL
    AND length(order_id) <= 20 AND length(sku_id) <= 20 AND length(customer) <= 255
    AND quantity BETWEEN -32768 AND 32767
    AND returned_quantity BETWEEN -32768 AND 32767
) t
WHERE pick = 1
"""

# Failing export rows with their sorted reasons.
QUARANTINE_BAD_LINES = """
SELECT file_name, CAST(row_no AS INTEGER) AS row_no, min(reasons) AS reasons
FROM (
  SELECT file_name, row_no, list_sort(list_filter([
      CASE WHEN order_id IS NULL THEN 'null:order_id' END,
      CASE WHEN customer IS NULL THEN 'null:customer' END,
      CASE WHEN order_date IS NULL THEN 'null:order_date' END,
      CASE WHEN sku_id IS NULL THEN 'null:sku_id' END,
      CASE WHEN sales IS NULL THEN 'null:sales' END,
      CASE WHEN quantity IS NULL THEN 'null:quantity' END,
      CASE WHEN returned_quantity IS NULL THEN 'null:returned_quantity' END,
      CASE WHEN net_sales IS NULL THEN 'null:net_sales' END,
      CASE WHEN shipping_fee IS NULL THEN 'null:shipping_fee' END,
      CASE WHEN total IS NULL THEN 'null:total' END,
      CASE WHEN length(order_id) > 20 THEN 'too_long:order_id' END,
      CASE WHEN length(customer) > 255 THEN 'too_long:customer' END,
      CASE WHEN length(sku_id) > 20 THEN 'too_long:sku_id' END,
      CASE WHEN quantity NOT BETWEEN -32768 AND 32767 THEN 'out_of_range:quantity' END,
      CASE WHEN returned_quantity NOT BETWEEN -32768 AND 32767
           THEN 'out_of_range:returned_quantity' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM order_lines
) r
WHERE len(reasons) > 0
GROUP BY file_name, row_no
"""

# Per order key: summed measures, rounded mean amounts, integer promotion.
ORDER_AMOUNTS = f"""
SELECT order_id, customer_id, order_date, n, sales, quantity, return_q,
  CAST(CASE WHEN s_net < 0 THEN -((2 * -s_net + n) // (2 * n)) ELSE (2 * s_net + n) // (2 * n) END AS INTEGER) AS net_sales,
  CAST(CASE WHEN s_ship < 0 THEN -((2 * -s_ship + n) // (2 * n)) ELSE (2 * s_ship + n) // (2 * n) END AS INTEGER) AS shipping_fee,
  CAST(CASE WHEN s_tot < 0 THEN -((2 * -s_tot + n) // (2 * n)) ELSE (2 * s_tot + n) // (2 * n) END AS INTEGER) AS total,
  CAST(CASE WHEN p_num < 0 THEN -((2 * -p_num + n) // (2 * n)) ELSE (2 * p_num + n) // (2 * n) END AS BIGINT) AS promotion
FROM (
  SELECT order_id, customer_id, order_date, CAST(count(*) AS BIGINT) AS n,
         CAST(sum(sales) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity,
         CAST(sum(return_q) AS BIGINT) AS return_q,
         CAST(sum(net_sales) AS BIGINT) AS s_net, CAST(sum(shipping_fee) AS BIGINT) AS s_ship,
         CAST(sum(total) AS BIGINT) AS s_tot,
         CAST(sum(sales) * count(*) + sum(shipping_fee) - sum(total) AS BIGINT) AS p_num
  FROM ({CONFORMED_LINES}) l
  GROUP BY order_id, customer_id, order_date
) a
"""

ORDER_PROMOTION = f"""
SELECT order_id, customer_id, order_date, CAST(promotion AS INTEGER) AS promotion
FROM ({ORDER_AMOUNTS}) a
"""

TOTAL_BY_ORDER = f"""
SELECT order_id, customer_id, order_date, CAST(sales AS INTEGER) AS sales,
       CAST(quantity AS SMALLINT) AS quantity, CAST(return_q AS SMALLINT) AS return_q,
       net_sales, shipping_fee, total, CAST(promotion AS DOUBLE) AS promotion
FROM ({ORDER_AMOUNTS}) a
"""

# Paid lines with the order promotion and the per-order_id paid-line count.
PAID_LINES = f"""
SELECT l.*, a.promotion AS p, count(*) OVER (PARTITION BY l.order_id) AS n_paid
FROM ({CONFORMED_LINES}) l
JOIN ({ORDER_AMOUNTS}) a USING (order_id, customer_id, order_date)
WHERE l.total > 0
"""

SALES_BY_SKU = f"""
SELECT order_id, customer_id, order_date, sku_id, CAST(sales - p AS INTEGER) AS sales,
       quantity, return_q, CAST(p AS DOUBLE) / n_paid AS promotion
FROM ({PAID_LINES}) x
"""

NEGATIVE_LINE_SALES = f"""
SELECT order_id, customer_id, order_date, sku_id, sales AS gross_sales,
       CAST(p AS INTEGER) AS order_promotion, CAST(sales - p AS INTEGER) AS sales
FROM ({PAID_LINES}) x
WHERE sales - p < 0
"""

FACT_ORPHANS = f"""
SELECT f.order_id, f.customer_id, f.order_date, f.sku_id,
       d.date_id IS NULL AS missing_date, s.sku_id IS NULL AS missing_sku
FROM ({SALES_BY_SKU}) f
LEFT JOIN date_dimension d ON d.date_id = f.order_date
LEFT JOIN sku_dimension s ON s.sku_id = f.sku_id
WHERE d.date_id IS NULL OR s.sku_id IS NULL
"""

FACT_RECONCILIATION = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.sales AS order_sales,
       o.promotion AS order_promotion, CAST(coalesce(l.line_rows, 0) AS BIGINT) AS line_rows,
       CAST(l.line_sales AS BIGINT) AS line_sales, coalesce(l.line_rows, 0) > 0 AS paid
FROM ({TOTAL_BY_ORDER}) o
LEFT JOIN (
  SELECT order_id, customer_id, order_date, count(*) AS line_rows, sum(sales) AS line_sales
  FROM ({SALES_BY_SKU}) f GROUP BY ALL
) l USING (order_id, customer_id, order_date)
"""

LOAD_DIM_DATE = """
SELECT * FROM date_dimension
UNION ALL
SELECT CAST(d AS DATE) AS date_id, CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER),
       strftime(d, '%b'), CAST(day(d) AS INTEGER), strftime(d, '%a')
FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date_id FROM date_dimension)
"""

INCOMPLETE_PRODUCTS = """
SELECT file_name, row_no, sku_id, list_filter([
    CASE WHEN sku_id IS NULL THEN 'sku_id' END,
    CASE WHEN sku_name IS NULL THEN 'sku_name' END,
    CASE WHEN brand IS NULL THEN 'brand' END,
    CASE WHEN item_id IS NULL THEN 'item_id' END,
    CASE WHEN category IS NULL THEN 'category' END,
    CASE WHEN list_price IS NULL THEN 'list_price' END], lambda x: x IS NOT NULL) AS missing
FROM product_sheet
WHERE sku_id IS NULL OR sku_name IS NULL OR brand IS NULL OR item_id IS NULL
   OR category IS NULL OR list_price IS NULL
"""

PRODUCT_SHEET_REJECTS = """
SELECT * FROM (
  SELECT file_name, row_no, sku_id, list_filter([
      CASE WHEN length(sku_id) > 20 THEN 'too_long:sku_id' END,
      CASE WHEN length(sku_name) > 255 THEN 'too_long:sku_name' END,
      CASE WHEN length(brand) > 10 THEN 'too_long:brand' END,
      CASE WHEN length(item_id) > 20 THEN 'too_long:item_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM product_sheet
  WHERE sku_id IS NOT NULL AND sku_name IS NOT NULL AND brand IS NOT NULL
    AND item_id IS NOT NULL AND category IS NOT NULL AND list_price IS NOT NULL
) r WHERE len(reasons) > 0
"""

def _split(sql: str, op: str) -> str:
    """``sql`` over the export rows on one side of the 2025-01-01 UTC split."""
    return sql.replace(
        "FROM order_lines\n  WHERE ",
        f"FROM order_lines\n  WHERE exported_at {op} TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ",
    )


# Valid export rows keyed by line key, with provenance and unrounded measures.
VALID_ROWS = """
SELECT order_id, customer AS customer_id, CAST(order_date AS DATE) AS order_date, sku_id,
       exported_at, file_name, row_no, returned_quantity,
       sales, quantity, net_sales, shipping_fee, total
FROM order_lines
WHERE order_id IS NOT NULL AND customer IS NOT NULL AND order_date IS NOT NULL
  AND sku_id IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL
  AND returned_quantity IS NOT NULL AND net_sales IS NOT NULL
  AND shipping_fee IS NOT NULL AND total IS NOT NULL
  AND length(order_id) <= 20 AND length(sku_id) <= 20 AND length(customer) <= 255
  AND quantity BETWEEN -32768 AND 32767 AND returned_quantity BETWEEN -32768 AND 32767
"""

TWO_DATE_ORDERS = f"""
SELECT order_id, count(DISTINCT order_date) AS dates, count(DISTINCT customer_id) AS customers,
       count(*) AS lines, min(order_date) AS first_date, max(order_date) AS last_date
FROM ({CONFORMED_LINES}) l GROUP BY order_id HAVING count(DISTINCT order_date) > 1
"""

DUPLICATE_EXPORT_LINES = f"""
SELECT order_id, customer_id, order_date, sku_id, count(*) AS copies,
       count(DISTINCT file_name) AS files, min(exported_at) AS first_exported_at,
       max(exported_at) AS last_exported_at,
       count(DISTINCT (sales, quantity, returned_quantity, net_sales, shipping_fee, total)) > 1 AS changed
FROM ({VALID_ROWS}) v
GROUP BY order_id, customer_id, order_date, sku_id HAVING count(*) > 1
"""

LATE_ARRIVING_LINES = f"""
SELECT l.order_id, l.customer_id, l.order_date, l.sku_id, f.first_export_date,
       CAST(f.first_export_date - l.order_date AS INTEGER) AS lag_days
FROM ({CONFORMED_LINES}) l
JOIN (SELECT order_id, customer_id, order_date, sku_id,
             CAST(timezone('UTC', min(exported_at)) AS DATE) AS first_export_date
      FROM ({VALID_ROWS}) v GROUP BY ALL) f USING (order_id, customer_id, order_date, sku_id)
WHERE f.first_export_date - l.order_date > 14
"""

RETURN_UPDATES = f"""
SELECT order_id, customer_id, order_date, sku_id,
       CAST(arg_min(returned_quantity, (exported_at, file_name, row_no)) AS INTEGER) AS earliest_return_q,
       CAST(arg_max(returned_quantity, (exported_at, file_name, row_no)) AS INTEGER) AS latest_return_q,
       min(exported_at) AS earliest_exported_at, max(exported_at) AS latest_exported_at
FROM ({VALID_ROWS}) v
GROUP BY order_id, customer_id, order_date, sku_id
HAVING arg_min(returned_quantity, (exported_at, file_name, row_no))
    <> arg_max(returned_quantity, (exported_at, file_name, row_no))
"""

ORDER_AMOUNT_INCONSISTENCY = f"""
SELECT order_id, customer_id, order_date, count(*) AS lines,
       count(DISTINCT net_sales) AS distinct_net_sales,
       count(DISTINCT shipping_fee) AS distinct_shipping_fee,
       count(DISTINCT total) AS distinct_total
FROM ({CONFORMED_LINES}) l GROUP BY order_id, customer_id, order_date
HAVING count(DISTINCT net_sales) > 1 OR count(DISTINCT shipping_fee) > 1 OR count(DISTINCT total) > 1
"""

LINES_PER_ORDER_HISTOGRAM = f"""
SELECT lines, count(*) AS orders FROM (
  SELECT count(*) AS lines FROM ({CONFORMED_LINES}) l GROUP BY order_id, customer_id, order_date
) t GROUP BY lines
"""

CUSTOMER_IDENTITY_VARIANTS = f"""
SELECT lower(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS normalized,
       count(DISTINCT customer_id) AS variants,
       count(DISTINCT (order_id, customer_id, order_date)) AS orders, count(*) AS lines
FROM ({CONFORMED_LINES}) l GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
"""

DAILY_SALES_SUMMARY = f"""
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE total = 0) AS cancelled,
       CAST(sum(sales) AS BIGINT) AS gross_sales, CAST(sum(total) AS BIGINT) AS order_total,
       sum(promotion) AS promotion
FROM ({TOTAL_BY_ORDER}) o GROUP BY order_date
"""

WEEKDAY_SALES = f"""
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday_no, strftime(order_date, '%a') AS dayname,
       count(*) AS orders, CAST(sum(sales) AS BIGINT) AS gross_sales,
       CAST(sum(total) AS BIGINT) AS order_total
FROM ({TOTAL_BY_ORDER}) o GROUP BY 1, 2
"""

TOP_SKUS_BY_SALES = f"""
SELECT CAST(row_number() OVER (ORDER BY gross_sales DESC, sku_id) AS INTEGER) AS rank,
       sku_id, gross_sales, units, orders
FROM (
  SELECT sku_id, CAST(sum(sales) AS BIGINT) AS gross_sales, CAST(sum(quantity) AS BIGINT) AS units,
         count(DISTINCT (order_id, customer_id, order_date)) AS orders
  FROM ({CONFORMED_LINES}) l WHERE total > 0 GROUP BY sku_id
) s
ORDER BY gross_sales DESC, sku_id LIMIT 20
"""

CUSTOMER_ORDER_SUMMARY = f"""
SELECT customer_id, count(*) AS orders, count(*) FILTER (WHERE total > 0) AS paid_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(sales) AS BIGINT) AS gross_sales, CAST(sum(total) AS BIGINT) AS spend,
       CAST(sum(return_q) AS BIGINT) AS returned_units
FROM ({TOTAL_BY_ORDER}) o GROUP BY customer_id
"""

RETURN_RATE_BY_SKU = f"""
SELECT sku_id, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(return_q) AS BIGINT) AS returned,
       CASE WHEN sum(quantity) <> 0 THEN sum(return_q) / sum(quantity) END AS return_rate
FROM ({CONFORMED_LINES}) l GROUP BY sku_id
"""

PROMOTION_DEPTH_BY_MONTH = f"""
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
       CAST(sum(sales) AS BIGINT) AS gross_sales, sum(promotion) AS promotion,
       CASE WHEN sum(sales) <> 0 THEN sum(promotion) / sum(sales) END AS depth
FROM ({TOTAL_BY_ORDER}) o WHERE total > 0 GROUP BY 1
"""

MONTHLY_COHORT_RETENTION = f"""
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
  FROM ({TOTAL_BY_ORDER}) o WHERE total > 0
), c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
         AS month_offset,
       count(DISTINCT a.customer_id) AS customers,
       (SELECT count(*) FROM c c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""

CUSTOMER_RFM = f"""
SELECT customer_id, CAST(DATE '2025-07-01' - max(order_date) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(total) AS BIGINT) AS monetary
FROM ({TOTAL_BY_ORDER}) o WHERE total > 0 AND order_date < DATE '2025-07-01' GROUP BY customer_id
"""

SKU_ROLLING_7DAY_UNITS = f"""
SELECT sku_id, order_date, units_day,
       CAST(sum(units_day) OVER (PARTITION BY sku_id ORDER BY order_date
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d
FROM (SELECT sku_id, order_date, CAST(sum(quantity) AS BIGINT) AS units_day
      FROM ({CONFORMED_LINES}) l GROUP BY sku_id, order_date) d
"""

CUSTOMER_RUNNING_SPEND = f"""
SELECT customer_id, order_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(sum(total) OVER w AS BIGINT) AS running_total
FROM ({TOTAL_BY_ORDER}) o
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PER_COLUMN_GUARD = f"""
WITH old AS ({_split(SALES_BY_SKU, "<")}),
new AS ({_split(SALES_BY_SKU, ">=")})
SELECT * FROM new
WHERE order_id NOT IN (SELECT order_id FROM old) AND customer_id NOT IN (SELECT customer_id FROM old)
  AND order_date NOT IN (SELECT order_date FROM old) AND sku_id NOT IN (SELECT sku_id FROM old)
"""

INCREMENTAL_SALES_BY_SKU = f"""
WITH old AS ({_split(SALES_BY_SKU, "<")}),
new AS ({_split(SALES_BY_SKU, ">=")})
SELECT * FROM new n
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.order_id = n.order_id AND o.customer_id = n.customer_id
                  AND o.order_date = n.order_date AND o.sku_id = n.sku_id)
"""

INCREMENTAL_TOTAL_BY_ORDER = f"""
WITH old AS ({_split(TOTAL_BY_ORDER, "<")}),
new AS ({_split(TOTAL_BY_ORDER, ">=")})
SELECT * FROM new n
WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.order_id = n.order_id AND o.customer_id = n.customer_id
                  AND o.order_date = n.order_date)
"""

LINE_KEY_VIOLATIONS = """
SELECT file_name, order_id, customer AS customer_id, CAST(order_date AS DATE) AS order_date, sku_id,
       count(*) AS copies
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""

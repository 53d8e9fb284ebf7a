"""Expected results of the core jobs as SQL (DuckDB dialect), used to test them.

The tables are available as views named ``order_feed``, ``landing_files`` and
``job_runs``. The SQL is written independently of the Spark code: JSON is parsed with
DuckDB's JSON functions, and de-duplication uses a window instead of an aggregate.
"""

# Cast bronze rows over the landed lines: blank lines dropped, non-objects null, the four
# casts applied, plus the landing columns used for ordering and grouping.
CAST_BRONZE_CTE = r"""
WITH lines AS (
  SELECT f.line_id, f.file_id, f.line_no, f.body, l.file_name, l.landed_at, l.producer
  FROM order_feed f JOIN landing_files l ON f.file_id = l.file_id
  WHERE NOT regexp_matches(f.body, '^\s*$')
), objs AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj FROM lines
), docs AS (
  SELECT *, CASE WHEN is_obj THEN body END AS doc FROM objs
), raw_fields AS (
  SELECT line_id, file_id, line_no, file_name, landed_at, producer,
    regexp_replace(body, '\r$', '') AS _raw,
    json_extract_string(doc, '$.order_id') AS order_id,
    json_extract_string(doc, '$.customer_name') AS customer_name,
    json_extract_string(doc, '$.product_name') AS product_name,
    json_extract_string(doc, '$.category') AS category,
    json_extract_string(doc, '$.quantity') AS q,
    json_extract_string(doc, '$.unit_price') AS up,
    json_extract_string(doc, '$.total_amount') AS ta,
    json_extract_string(doc, '$.region') AS region,
    json_extract_string(doc, '$.payment_method') AS payment_method,
    json_extract_string(doc, '$.order_status') AS order_status,
    json_extract_string(doc, '$.order_timestamp') AS ts
  FROM docs
), cast_bronze AS (
  SELECT line_id, file_id, line_no, file_name, landed_at, producer, _raw, order_id, customer_name, product_name,
    category, region, payment_method, order_status,
    CASE WHEN regexp_matches(q, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
         THEN try_cast(trunc(try_cast(q AS DOUBLE)) AS INTEGER) END AS quantity,
    CASE WHEN regexp_matches(up, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(up AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_matches(ta, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN try_cast(ta AS DOUBLE) END AS total_amount,
    CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
         THEN try_cast(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ)
              AT TIME ZONE 'UTC' END AS order_timestamp
  FROM raw_fields
), checked AS (
  SELECT *, order_id IS NOT NULL AND customer_name IS NOT NULL AND coalesce(quantity > 0, false)
            AND order_timestamp IS NOT NULL AS is_valid,
         list_filter([CASE WHEN order_id IS NULL THEN 'valid_order_id' END,
                      CASE WHEN customer_name IS NULL THEN 'valid_customer' END,
                      CASE WHEN NOT coalesce(quantity > 0, false) THEN 'valid_quantity' END,
                      CASE WHEN order_timestamp IS NULL THEN 'valid_timestamp' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM cast_bronze
), silver AS (
  SELECT * FROM checked WHERE is_valid
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, line_id) = 1
)
"""

SILVER_ROWS_SQL = CAST_BRONZE_CTE + """
SELECT order_id, customer_name, product_name, category, quantity, unit_price, total_amount, region,
       payment_method, order_status, order_timestamp, _raw, file_name AS _source_file
FROM silver
"""

QUARANTINE_ROWS_SQL = CAST_BRONZE_CTE + """
SELECT order_id, customer_name, quantity, order_timestamp, _raw, file_name AS _source_file
FROM checked WHERE NOT is_valid
"""

CAST_TYPES_SQL = CAST_BRONZE_CTE + """
SELECT _raw, order_timestamp, quantity, unit_price, total_amount FROM cast_bronze
"""

REVENUE_BY_CATEGORY_5MIN_SQL = CAST_BRONZE_CTE + """
SELECT make_timestamp((epoch_us(order_timestamp) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(order_timestamp) // 300000000) * 300000000 + 300000000) AS window_end,
       category,
       CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue,
       count(order_id) AS order_count
FROM silver GROUP BY ALL
"""

ORDERS_BY_REGION_SQL = CAST_BRONZE_CTE + """
SELECT region, count(order_id) AS order_count,
       CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM silver GROUP BY region
"""

PRODUCT_TOTALS_SQL = CAST_BRONZE_CTE + """
SELECT product_name, category, CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM silver GROUP BY product_name, category
"""

CORRUPT_LINES_SQL = r"""
SELECT l.file_name, f.line_no, f.body AS raw
FROM order_feed f JOIN landing_files l ON f.file_id = l.file_id
WHERE NOT regexp_matches(f.body, '^\s*$')
  AND NOT coalesce(json_type(CASE WHEN json_valid(f.body) THEN f.body END) = 'OBJECT', false)
"""

QUARANTINED_RECORDS_SQL = CAST_BRONZE_CTE + """
SELECT count(*) AS quarantined_records FROM checked WHERE NOT is_valid
"""

# The scheduled job replayed from its run log: each file goes to the first successful
# bronze attempt starting after it landed, each bronze attempt to the next successful
# silver attempt, and each silver attempt to the next successful gold attempt (ASOF joins).
REPLAY_CTE = CAST_BRONZE_CTE.rstrip().rstrip(")") + r"""), attempts AS (
  SELECT task, attempt_id, started_at FROM job_runs WHERE status = 'SUCCEEDED' AND started_at IS NOT NULL
), bronze_att AS (SELECT attempt_id, started_at FROM attempts WHERE task = 'bronze_ingest'
), silver_att AS (SELECT attempt_id, started_at FROM attempts WHERE task = 'silver_refine'
), gold_att AS (SELECT attempt_id, started_at FROM attempts WHERE task = 'gold_aggregate'
), file_batch AS (
  SELECT l.file_id, b.attempt_id AS bronze_id, b.started_at AS bronze_at
  FROM landing_files l ASOF JOIN bronze_att b ON l.landed_at < b.started_at
), b2s AS (
  SELECT b.attempt_id AS bronze_id, s.attempt_id AS silver_id, s.started_at AS silver_at
  FROM bronze_att b ASOF JOIN silver_att s ON b.started_at < s.started_at
), s2g AS (
  SELECT s.attempt_id AS silver_id, g.attempt_id AS gold_id, g.started_at AS gold_at
  FROM silver_att s ASOF JOIN gold_att g ON s.started_at < g.started_at
), taken AS (
  SELECT c.*, fb.bronze_id, b2s.silver_id, s2g.gold_id, s2g.gold_at
  FROM checked c JOIN file_batch fb ON c.file_id = fb.file_id
  LEFT JOIN b2s ON fb.bronze_id = b2s.bronze_id
  LEFT JOIN s2g ON b2s.silver_id = s2g.silver_id
), replay_silver AS (
  SELECT * FROM taken WHERE is_valid AND silver_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, line_id) = 1
), gold_in AS (
  SELECT *, make_timestamp((epoch_us(order_timestamp) // 300000000) * 300000000) AS window_start,
         make_timestamp((epoch_us(order_timestamp) // 300000000) * 300000000 + 300000000) AS window_end
  FROM replay_silver WHERE gold_id IS NOT NULL
), batch_max AS (
  SELECT gold_id, max(order_timestamp) AS batch_max_event FROM gold_in GROUP BY gold_id
), watermarks AS (
  SELECT g.attempt_id, g.started_at, m.batch_max_event,
         date_trunc('millisecond', max(m.batch_max_event) OVER (ORDER BY g.started_at, g.attempt_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - INTERVAL 10 MINUTE AS watermark
  FROM gold_att g LEFT JOIN batch_max m ON g.attempt_id = m.gold_id
), counted AS (
  SELECT i.* FROM gold_in i JOIN watermarks w ON i.gold_id = w.attempt_id
  WHERE w.watermark IS NULL OR i.window_end > w.watermark
)
"""

STREAM_WATERMARK_SQL = REPLAY_CTE + """
SELECT attempt_id, watermark, batch_max_event FROM watermarks
"""

GOLD_WINDOWED_REPLAY_SQL = REPLAY_CTE + """
SELECT window_start, window_end, category, CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue,
       count(order_id) AS order_count
FROM counted GROUP BY ALL
"""

APPEND_STREAM_SQL = REPLAY_CTE + """
SELECT b.attempt_id, count(t.line_id) AS rows_appended
FROM bronze_att b LEFT JOIN taken t ON t.bronze_id = b.attempt_id GROUP BY b.attempt_id
"""

REVENUE_TIMELINE_SQL = GOLD_WINDOWED_REPLAY_SQL.rstrip() + """
ORDER BY window_start DESC, category ASC NULLS LAST
"""


FLATTEN_WINDOW_SQL = CAST_BRONZE_CTE + """
SELECT order_id, category,
       make_timestamp((epoch_us(order_timestamp) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(order_timestamp) // 300000000) * 300000000 + 300000000) AS window_end
FROM silver
"""

FILTER_RECENT_SQL = CAST_BRONZE_CTE + """
SELECT order_id, order_timestamp FROM silver
WHERE order_timestamp >= (SELECT max(order_timestamp) FROM silver) - INTERVAL 5 MINUTE
"""

ORDERS_LAST_5_MIN_SQL = CAST_BRONZE_CTE + """
SELECT count(*) AS orders_last_5_min FROM silver
WHERE order_timestamp >= (SELECT max(order_timestamp) FROM silver) - INTERVAL 5 MINUTE
"""

TOP_PRODUCTS_SQL = PRODUCT_TOTALS_SQL.rstrip() + """
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST
LIMIT 10
"""

REGION_RANKING_SQL = ORDERS_BY_REGION_SQL.rstrip() + """
ORDER BY total_revenue DESC NULLS LAST, region ASC NULLS LAST
"""

QUARANTINE_BY_RULE_SQL = CAST_BRONZE_CTE + """
SELECT rule_name, count(*) AS rows, count(*) FILTER (WHERE len(failed_rules) = 1) AS only_rule_rows
FROM (SELECT unnest(failed_rules) AS rule_name, failed_rules FROM checked WHERE NOT is_valid)
GROUP BY rule_name
"""

CLOCK_SKEW_SQL = CAST_BRONZE_CTE + """
SELECT order_id, order_timestamp, landed_at AT TIME ZONE 'UTC' AS landed_at,
       (epoch_us(order_timestamp) - epoch_us(landed_at)) / 1000000.0 AS skew_seconds, producer
FROM silver WHERE epoch_us(order_timestamp) > epoch_us(landed_at)
"""

DUPLICATE_DELIVERIES_SQL = CAST_BRONZE_CTE + """
SELECT order_id, count(*) AS copies, count(DISTINCT file_name) AS files, count(DISTINCT order_status) AS statuses,
       min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at, max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at
FROM cast_bronze WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

LAYER_RECONCILIATION_SQL = CAST_BRONZE_CTE + r"""
, feed AS (
  SELECT CAST(l.landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, count(*) AS feed_lines,
         count(*) FILTER (WHERE regexp_matches(f.body, '^\s*$')) AS blank_lines
  FROM order_feed f JOIN landing_files l ON f.file_id = l.file_id GROUP BY 1
), days AS (
  SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date FROM landing_files
), per_day AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date,
         count(*) FILTER (WHERE NOT is_valid) AS quarantine_rows, count(*) FILTER (WHERE is_valid) AS valid_rows
  FROM checked GROUP BY 1
), silver_day AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, count(*) AS silver_rows FROM silver GROUP BY 1
)
SELECT d.landed_date, coalesce(feed_lines, 0) AS feed_lines, coalesce(blank_lines, 0) AS blank_lines,
       coalesce(feed_lines, 0) - coalesce(blank_lines, 0) AS bronze_rows, coalesce(silver_rows, 0) AS silver_rows,
       coalesce(quarantine_rows, 0) AS quarantine_rows, coalesce(valid_rows, 0) - coalesce(silver_rows, 0) AS duplicate_rows
FROM days d LEFT JOIN feed USING (landed_date) LEFT JOIN per_day USING (landed_date) LEFT JOIN silver_day USING (landed_date)
"""

PRODUCER_QUALITY_SQL = CAST_BRONZE_CTE + r"""
, files AS (SELECT producer, count(*) AS files FROM landing_files GROUP BY producer
), line_stats AS (
  SELECT l.producer, count(*) AS lines,
         count(*) FILTER (WHERE regexp_matches(f.body, '^\s*$')) AS blank_lines,
         count(*) FILTER (WHERE NOT regexp_matches(f.body, '^\s*$')
                          AND NOT coalesce(json_type(CASE WHEN json_valid(f.body) THEN f.body END) = 'OBJECT', false))
           AS corrupt_lines
  FROM order_feed f JOIN landing_files l ON f.file_id = l.file_id GROUP BY l.producer
), q AS (SELECT producer, count(*) AS quarantined_rows FROM checked WHERE NOT is_valid GROUP BY producer
), s AS (SELECT producer, count(*) AS silver_rows FROM silver GROUP BY producer)
SELECT producer, files, coalesce(lines, 0) AS lines, coalesce(blank_lines, 0) AS blank_lines,
       coalesce(corrupt_lines, 0) AS corrupt_lines, coalesce(quarantined_rows, 0) AS quarantined_rows,
       coalesce(silver_rows, 0) AS silver_rows
FROM files LEFT JOIN line_stats USING (producer) LEFT JOIN q USING (producer) LEFT JOIN s USING (producer)
"""

READ_TABLE_STREAM_SQL = REPLAY_CTE + """
SELECT s.attempt_id, count(t.line_id) AS bronze_rows
FROM silver_att s LEFT JOIN taken t ON t.silver_id = s.attempt_id GROUP BY s.attempt_id
"""

GOLD_REGION_TOTALS_SQL = REPLAY_CTE + """
SELECT region, count(order_id) AS order_count, CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM gold_in GROUP BY region
"""

STREAM_LATE_DATA_SQL = REPLAY_CTE + """
, per AS (
  SELECT i.gold_id, count(*) AS rows_in,
         count(*) FILTER (WHERE w.watermark IS NOT NULL AND i.window_end <= w.watermark) AS rows_late
  FROM gold_in i JOIN watermarks w ON i.gold_id = w.attempt_id GROUP BY i.gold_id
), win AS (
  SELECT gold_id, count(*) AS windows_updated
  FROM (SELECT DISTINCT gold_id, window_start, category FROM counted) GROUP BY gold_id
)
SELECT g.attempt_id, coalesce(rows_in, 0) AS rows_in, coalesce(rows_late, 0) AS rows_late,
       coalesce(windows_updated, 0) AS windows_updated
FROM gold_att g LEFT JOIN per ON per.gold_id = g.attempt_id LEFT JOIN win ON win.gold_id = g.attempt_id
"""

LATE_ROWS_DROPPED_SQL = REPLAY_CTE + """
SELECT i.order_id, i.order_timestamp, i.category, i.window_start, i.gold_id AS attempt_id, w.watermark
FROM gold_in i JOIN watermarks w ON i.gold_id = w.attempt_id
WHERE w.watermark IS NOT NULL AND i.window_end <= w.watermark
"""

STREAM_APPEND_CLOSED_WINDOWS_SQL = REPLAY_CTE + """
SELECT window_start, window_end, category, CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue,
       count(order_id) AS order_count
FROM counted
WHERE window_end <= (SELECT date_trunc('millisecond', max(order_timestamp)) - INTERVAL 10 MINUTE FROM gold_in)
GROUP BY ALL
"""

GOLD_PRODUCT_TOTALS_SQL = REPLAY_CTE + """
SELECT product_name, category, CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM gold_in GROUP BY product_name, category
"""

INGEST_BACKLOG_SQL = REPLAY_CTE + r"""
, files_per AS (
  SELECT fb.bronze_id, count(*) AS files_taken, min(l.landed_at) AS oldest
  FROM file_batch fb JOIN landing_files l ON fb.file_id = l.file_id GROUP BY fb.bronze_id
), lines_per AS (SELECT bronze_id, count(*) AS lines_taken FROM taken GROUP BY bronze_id)
SELECT b.attempt_id, b.started_at AT TIME ZONE 'UTC' AS started_at, coalesce(files_taken, 0) AS files_taken,
       coalesce(lines_taken, 0) AS lines_taken, (epoch_us(b.started_at) - epoch_us(oldest)) / 1000000.0 AS max_wait_seconds
FROM bronze_att b LEFT JOIN files_per f ON f.bronze_id = b.attempt_id LEFT JOIN lines_per l ON l.bronze_id = b.attempt_id
"""

UPSERT_STREAM_SQL = REPLAY_CTE + """
, pairs AS (SELECT DISTINCT gold_id, gold_at, product_name, category FROM gold_in
), changed AS (SELECT gold_id, gold_at, count(*) AS keys_changed FROM pairs GROUP BY gold_id, gold_at
), first_seen AS (
  SELECT product_name, category, min(gold_at) AS first_at FROM pairs GROUP BY product_name, category
), new_keys AS (SELECT first_at, count(*) AS n FROM first_seen GROUP BY first_at)
SELECT c.gold_id AS attempt_id, c.keys_changed,
       CAST(sum(coalesce(n, 0)) OVER (ORDER BY c.gold_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS table_rows
FROM changed c LEFT JOIN new_keys k ON k.first_at = c.gold_at
"""

STREAM_RUNNING_TOTALS_SQL = REPLAY_CTE + """
, per AS (
  SELECT gold_id, gold_at, region, count(order_id) AS n, sum(CAST(total_amount AS DECIMAL(38,10))) AS amount,
         count(total_amount) AS n_amount
  FROM gold_in GROUP BY gold_id, gold_at, region
)
SELECT gold_id AS attempt_id, region,
       CAST(sum(n) OVER w AS BIGINT) AS order_count,
       CASE WHEN sum(n_amount) OVER w > 0 THEN CAST(sum(amount) OVER w AS DOUBLE) END AS total_revenue
FROM per
WINDOW w AS (PARTITION BY region ORDER BY gold_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CREATE_ON_FIRST_BATCH_SQL = REPLAY_CTE + """
SELECT gold_id AS attempt_id, count(*) AS created_rows
FROM (SELECT DISTINCT gold_id, gold_at, window_start, category FROM counted)
GROUP BY gold_id, gold_at ORDER BY gold_at LIMIT 1
"""

READ_TABLE_SNAPSHOT_SQL = REPLAY_CTE + """
SELECT region, count(order_id) AS order_count, CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM gold_in
WHERE gold_at <= (SELECT max(started_at) FROM gold_att WHERE started_at < TIMESTAMPTZ '2024-05-09 12:00:00+00')
GROUP BY region
"""

STREAM_DEDUPE_SQL = REPLAY_CTE + """
SELECT order_id, arg_min(file_name, (landed_at, line_id)) AS kept_source_file,
       arg_min(order_status, (landed_at, line_id)) AS kept_order_status, count(*) - 1 AS dropped_copies
FROM taken WHERE is_valid AND silver_id IS NOT NULL GROUP BY order_id
"""

RUNNING_VS_WINDOWED_SQL = REPLAY_CTE + """
, running AS (
  SELECT category, count(order_id) AS running_orders, sum(CAST(total_amount AS DECIMAL(38,10))) AS running_amount
  FROM silver GROUP BY category
), windowed AS (
  SELECT category, count(order_id) AS windowed_orders, sum(CAST(total_amount AS DECIMAL(38,10))) AS windowed_amount
  FROM counted GROUP BY category
)
SELECT r.category, r.running_orders, CAST(r.running_amount AS DOUBLE) AS running_revenue,
       coalesce(w.windowed_orders, 0) AS windowed_orders, CAST(w.windowed_amount AS DOUBLE) AS windowed_revenue,
       r.running_orders - coalesce(w.windowed_orders, 0) AS dropped_orders
FROM running r LEFT JOIN windowed w ON r.category IS NOT DISTINCT FROM w.category
"""

EXPECTATION_METRICS_SQL = CAST_BRONZE_CTE + """
, deduped AS (
  SELECT * FROM cast_bronze QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, line_id) = 1
)
SELECT 'valid_order_id' AS rule_name, count(*) FILTER (WHERE order_id IS NULL) AS failed_rows,
       count(*) FILTER (WHERE order_id IS NOT NULL) AS passed_rows FROM deduped
UNION ALL
SELECT 'valid_customer', count(*) FILTER (WHERE customer_name IS NULL), count(*) FILTER (WHERE customer_name IS NOT NULL)
FROM deduped
UNION ALL
SELECT 'valid_quantity', count(*) FILTER (WHERE NOT coalesce(quantity > 0, false)),
       count(*) FILTER (WHERE coalesce(quantity > 0, false)) FROM deduped
"""

RULE_FAILURES_BY_FILE_SQL = CAST_BRONZE_CTE + """
SELECT file_name, producer, count(*) AS bronze_rows, count(*) FILTER (WHERE NOT is_valid) AS quarantined_rows
FROM checked GROUP BY file_name, producer HAVING count(*) FILTER (WHERE NOT is_valid) > 0
ORDER BY quarantined_rows DESC, file_name ASC
"""

VALIDATE_ROWS_SQL = CAST_BRONZE_CTE + """
SELECT _raw, is_valid, failed_rules FROM checked
"""

LAYER_LATENCY_SQL = REPLAY_CTE + """
SELECT s2g.gold_id AS attempt_id, count(*) AS files,
       max((epoch_us(fb.bronze_at) - epoch_us(l.landed_at)) / 1000000.0) AS max_seconds_to_bronze,
       max((epoch_us(b2s.silver_at) - epoch_us(l.landed_at)) / 1000000.0) AS max_seconds_to_silver,
       max((epoch_us(s2g.gold_at) - epoch_us(l.landed_at)) / 1000000.0) AS max_seconds_to_gold
FROM landing_files l JOIN file_batch fb ON l.file_id = fb.file_id
JOIN b2s ON fb.bronze_id = b2s.bronze_id JOIN s2g ON b2s.silver_id = s2g.silver_id
GROUP BY s2g.gold_id
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = CAST_BRONZE_CTE + """
, per AS (
  SELECT product_name, category, count(order_id) AS orders,
         CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS revenue
  FROM silver WHERE product_name IS NOT NULL GROUP BY product_name, category
), names AS (SELECT product_name, count(*) AS categories FROM per GROUP BY product_name HAVING count(*) > 1)
SELECT p.product_name, p.category, n.categories, p.orders, p.revenue FROM per p JOIN names n USING (product_name)
"""

VALUE_VARIANTS_SQL = CAST_BRONZE_CTE + r"""
, vals AS (
  SELECT 'category' AS column_name, category AS value FROM silver WHERE category IS NOT NULL
  UNION ALL SELECT 'region', region FROM silver WHERE region IS NOT NULL
), per AS (
  SELECT column_name, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normalized, value, count(*) AS rows
  FROM vals GROUP BY ALL
)
SELECT column_name, normalized, count(*) AS variants, sum(rows) AS rows, list_sort(list(value)) AS spellings
FROM per GROUP BY column_name, normalized HAVING count(*) > 1
"""

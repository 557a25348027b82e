"""Reference SQL (DuckDB dialect) for the loading and reporting jobs.

These statements restate what the Spark jobs compute, over the tables
``shard_files``, ``shard_lines`` and ``load_requests`` registered as views.
They use different techniques on purpose (fields split on quote characters
instead of a regular expression, a window instead of an aggregate for
deduplication), so agreement between the two is evidence for both.  Tests
run them with DuckDB and compare results with the Spark jobs.
"""

from __future__ import annotations


def _unquote(f: str) -> str:
    return (f"(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
            f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END)")


_ORDER_COLUMNS = ("order_id", "order_date", "region", "category",
                  "customer", "quantity", "unit_price", "currency")

_POSITIONS = ",\n    ".join(
    f"coalesce(list_position(names, '{c}'), 0) AS pos_{c}" for c in _ORDER_COLUMNS)
_ALL_ONCE = " AND ".join(
    f"len(list_filter(names, lambda x: x = '{c}')) = 1" for c in _ORDER_COLUMNS)
_MISSING = ("list_filter(['" + "', '".join(_ORDER_COLUMNS) + "'], "
            "lambda c: NOT list_contains(names, c))")
_VALUES = ",\n    ".join(
    f"nullif({_unquote(f'raw_fields[l.pos_{c}]')}, '') AS {c}" for c in _ORDER_COLUMNS)

# The shared chain: unique lines, field splitting, per-file layouts, rows
# read, typed rows with validation, clean rows per file, request outcomes
# and the shard winners of a full replay.
FEED_CTES = rf"""
WITH uniq_lines AS (
  SELECT DISTINCT file_path, line_no, line FROM shard_lines
),
texts AS (
  SELECT file_path, line_no,
    CASE WHEN line_no = 1
         THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
         ELSE regexp_replace(line, '\r$', '') END AS text
  FROM uniq_lines
),
balanced AS (
  SELECT *, CASE WHEN (length(text) - length(replace(text, '"', ''))) % 2 = 1
                 THEN text || '"' ELSE text END AS btext
  FROM texts
),
split AS (
  SELECT file_path, line_no, text,
    CASE WHEN text = '' THEN []::VARCHAR[] ELSE
    list_transform(
      string_split(array_to_string(list_transform(string_split(btext, '"'),
          lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(1)) ELSE s END), '"'), ','),
      lambda f: replace(f, chr(1), ',')) END AS raw_fields
  FROM balanced
),
file_lines AS (
  SELECT file_path, count(*) AS n_lines FROM uniq_lines GROUP BY file_path
),
headers AS (
  SELECT file_path, text AS header, raw_fields AS header_fields,
    list_transform(raw_fields, lambda f: lower(trim({_unquote('f')}, ' '))) AS names
  FROM split WHERE line_no = 1
),
layouts0 AS (
  SELECT fl.file_path, fl.n_lines, h.header,
    coalesce(h.names, []::VARCHAR[]) AS names,
    coalesce(len(h.header_fields), 0) AS n_fields
  FROM file_lines fl LEFT JOIN headers h USING (file_path)
),
layouts AS (
  SELECT *,
    {_POSITIONS},
    ({_ALL_ONCE}) AS header_ok,
    CASE WHEN len({_MISSING}) > 0 THEN 'missing: ' || array_to_string({_MISSING}, ', ')
         WHEN NOT ({_ALL_ONCE}) THEN 'duplicate column' END AS error
  FROM layouts0
),
header_check AS (
  SELECT sf.file_path, regexp_extract(sf.file_path, '[^/]*$') AS source_shard,
    l.header, coalesce(l.header_ok, false) AS ok,
    CASE WHEN l.file_path IS NULL THEN 'empty file' ELSE l.error END AS error
  FROM shard_files sf LEFT JOIN layouts l USING (file_path)
),
line_kinds AS (
  SELECT s.file_path, s.line_no, s.text, l.header_ok,
    CASE WHEN s.line_no = 1 THEN 'header'
         WHEN s.text = '' THEN 'blank'
         WHEN len(s.raw_fields) <> l.n_fields THEN 'malformed'
         ELSE 'row' END AS kind
  FROM split s JOIN layouts l USING (file_path)
),
shard_rows AS (
  SELECT s.file_path, regexp_extract(s.file_path, '[^/]*$') AS source_shard, s.line_no,
    {_VALUES}
  FROM split s JOIN layouts l USING (file_path)
  WHERE l.header_ok AND s.line_no > 1 AND s.text <> '' AND len(s.raw_fields) = l.n_fields
),
dated AS (
  SELECT *, trim(order_date, ' ') AS d_text FROM shard_rows
),
typed0 AS (
  SELECT file_path, source_shard, line_no,
    trim(order_id, ' ') AS order_id,
    CASE
      WHEN regexp_full_match(d_text, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN try_cast(printf('%04d-%02d-%02d',
           regexp_extract(d_text, '^(\d+)-(\d+)-(\d+)$', 1)::INT, regexp_extract(d_text, '^(\d+)-(\d+)-(\d+)$', 2)::INT,
           regexp_extract(d_text, '^(\d+)-(\d+)-(\d+)$', 3)::INT) AS DATE)
      WHEN regexp_full_match(d_text, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_cast(printf('%04d-%02d-%02d',
           regexp_extract(d_text, '^(\d+)/(\d+)/(\d+)$', 3)::INT, regexp_extract(d_text, '^(\d+)/(\d+)/(\d+)$', 1)::INT,
           regexp_extract(d_text, '^(\d+)/(\d+)/(\d+)$', 2)::INT) AS DATE)
      WHEN regexp_full_match(d_text, '\d{{1,2}}-\d{{1,2}}-\d{{4}}') THEN try_cast(printf('%04d-%02d-%02d',
           regexp_extract(d_text, '^(\d+)-(\d+)-(\d+)$', 3)::INT, regexp_extract(d_text, '^(\d+)-(\d+)-(\d+)$', 2)::INT,
           regexp_extract(d_text, '^(\d+)-(\d+)-(\d+)$', 1)::INT) AS DATE)
    END AS order_date,
    upper(trim(region, ' ')) AS region,
    lower(trim(category, ' ')) AS category,
    trim(customer, ' ') AS customer,
    try_cast(regexp_replace(quantity, '[^0-9-]', '', 'g') AS INTEGER) AS quantity,
    try_cast(regexp_replace(replace(unit_price, ',', '.'), '[^0-9.]', '', 'g') AS DOUBLE) AS unit_price,
    coalesce(nullif(upper(trim(currency, ' ')), ''), 'USD') AS currency
  FROM dated
),
typed AS (
  SELECT *,
    list_filter([CASE WHEN order_id IS NULL OR order_id = '' THEN 'missing_id' END,
                 CASE WHEN order_date IS NULL THEN 'bad_date' END,
                 CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
                 CASE WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price' END],
                lambda x: x IS NOT NULL) AS reasons
  FROM typed0
),
valid AS (
  SELECT *, quantity::DOUBLE * unit_price AS revenue FROM typed WHERE len(reasons) = 0
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY file_path, order_id
    ORDER BY order_date, region NULLS LAST, category NULLS LAST, customer NULLS LAST,
             quantity, unit_price, currency, line_no) AS rn,
    count(*) OVER (PARTITION BY file_path, order_id) AS copies
  FROM valid
),
clean AS (
  SELECT order_id, order_date, region, category, customer, quantity, unit_price,
         currency, revenue, file_path, source_shard
  FROM ranked WHERE rn = 1
),
file_audit AS (
  SELECT l.file_path, regexp_extract(l.file_path, '[^/]*$') AS source_shard,
    coalesce(r.rows_in, 0)::BIGINT AS rows_in,
    coalesce(c.rows_loaded, 0)::BIGINT AS rows_loaded,
    (coalesce(r.rows_in, 0) - coalesce(v.rows_valid, 0))::BIGINT AS rows_rejected,
    (coalesce(v.rows_valid, 0) - coalesce(c.rows_loaded, 0))::BIGINT AS rows_dupe
  FROM layouts l
  LEFT JOIN (SELECT file_path, count(*) AS rows_in FROM typed GROUP BY 1) r USING (file_path)
  LEFT JOIN (SELECT file_path, count(*) AS rows_valid FROM valid GROUP BY 1) v USING (file_path)
  LEFT JOIN (SELECT file_path, count(*) AS rows_loaded FROM clean GROUP BY 1) c USING (file_path)
  WHERE l.header_ok
),
reqs AS (
  SELECT DISTINCT request_id, run_id, requested_at, file_path, loaded_by,
    regexp_extract(file_path, '[^/]*$') AS source_shard
  FROM load_requests
),
outcomes AS (
  SELECT r.*,
    CASE WHEN hc.file_path IS NULL THEN 'missing file'
         WHEN NOT hc.ok THEN hc.error
         WHEN count(*) OVER (PARTITION BY r.run_id, r.source_shard) > 1 THEN 'name collision'
    END AS error
  FROM reqs r LEFT JOIN header_check hc ON hc.file_path = r.file_path
),
winners AS (
  SELECT source_shard, arg_max(file_path, run_id) AS file_path,
         arg_max(loaded_by, run_id) AS loaded_by, max(run_id) AS run_id
  FROM outcomes WHERE error IS NULL GROUP BY source_shard
),
final_orders AS (
  SELECT c.order_id, c.order_date, c.region, c.category, c.customer, c.quantity,
         c.unit_price, c.currency, c.revenue, c.source_shard, w.loaded_by
  FROM clean c JOIN winners w ON w.file_path = c.file_path
),
final_audit AS (
  SELECT w.loaded_by, a.source_shard, a.rows_in, a.rows_loaded, a.rows_rejected, a.rows_dupe
  FROM file_audit a JOIN winners w ON w.file_path = a.file_path
)
"""


def _q(body: str) -> str:
    return FEED_CTES + body


HEADER_CHECK_SQL = _q("SELECT file_path, source_shard, header, ok, error FROM header_check")

READ_SHARD_ROWS_SQL = _q("SELECT * FROM shard_rows")

LINE_CENSUS_SQL = _q("""
SELECT l.file_path, l.n_lines AS lines, l.header_ok,
  CASE WHEN l.header_ok THEN coalesce(k.rows_read, 0) ELSE 0 END::BIGINT AS rows_read,
  CASE WHEN l.header_ok THEN coalesce(k.blank, 0) END::BIGINT AS blank,
  CASE WHEN l.header_ok THEN coalesce(k.malformed, 0) END::BIGINT AS malformed
FROM layouts l LEFT JOIN (
  SELECT file_path, count(*) FILTER (kind = 'row') AS rows_read,
         count(*) FILTER (kind = 'blank') AS blank,
         count(*) FILTER (kind = 'malformed') AS malformed
  FROM line_kinds GROUP BY 1) k USING (file_path)
""")

CLEAN_ORDERS_SQL = _q("SELECT * FROM clean")

AUDIT_COUNTS_SQL = _q("SELECT * FROM file_audit WHERE file_path IN (SELECT file_path FROM shard_files)")

FAILED_REQUESTS_SQL = _q("""
SELECT request_id, run_id, file_path, source_shard, error FROM outcomes WHERE error IS NOT NULL
""")

CONVERGED_ORDERS_SQL = _q("SELECT * FROM final_orders")

FINAL_AUDIT_SQL = _q("SELECT * FROM final_audit")

REVENUE_BY_REGION_SQL = _q("""
SELECT region, count(*)::BIGINT AS orders, round(sum(revenue), 2)::DOUBLE AS revenue,
       round(avg(revenue), 2)::DOUBLE AS avg_order
FROM final_orders GROUP BY region
""")

REVENUE_BY_CATEGORY_SQL = _q("""
SELECT category, count(*)::BIGINT AS orders, round(sum(revenue), 2)::DOUBLE AS revenue
FROM final_orders GROUP BY category
""")

MONTHLY_TREND_SQL = _q("""
SELECT date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders,
       round(sum(revenue), 2)::DOUBLE AS revenue
FROM final_orders GROUP BY 1
""")

TOP_CUSTOMERS_SQL = _q("""
SELECT customer, count(*)::BIGINT AS orders, round(sum(revenue), 2)::DOUBLE AS spend
FROM final_orders GROUP BY customer
ORDER BY spend DESC, customer ASC NULLS LAST LIMIT 5
""")

AUDIT_REPORT_SQL = _q("""
SELECT loaded_by, source_shard, rows_in, rows_loaded, rows_rejected, rows_dupe,
  CASE WHEN rows_in > 0 THEN ((2000 * rows_loaded + rows_in) // (2 * rows_in)) / 10.0 END::DOUBLE AS pct_kept
FROM final_audit
""")

QUALITY_SUMMARY_SQL = _q("""
SELECT sum(rows_in)::BIGINT AS total_raw, sum(rows_loaded)::BIGINT AS total_clean,
  sum(rows_rejected)::BIGINT AS total_rejected, sum(rows_dupe)::BIGINT AS total_dupe,
  CASE WHEN sum(rows_in) > 0
       THEN ((2000 * sum(rows_loaded) + sum(rows_in)) // (2 * sum(rows_in))) / 10.0 END::DOUBLE AS pct_kept
FROM final_audit
""")

STORE_SUMMARY_SQL = _q("""
SELECT count(*)::BIGINT AS n, count(DISTINCT source_shard)::BIGINT AS shards,
       count(DISTINCT loaded_by)::BIGINT AS workers FROM final_orders
""")

STORE_STATUS_SQL = _q("""
SELECT (SELECT count(*) FROM final_orders)::BIGINT AS orders,
       (SELECT count(*) FROM final_audit)::BIGINT AS shards_loaded
""")

MONTHLY_TREND_BY_REGION_SQL = _q("""
SELECT region, date_trunc('month', order_date)::DATE AS month, count(*)::BIGINT AS orders,
       round(sum(revenue), 2)::DOUBLE AS revenue
FROM final_orders GROUP BY 1, 2
""")

REVENUE_BY_REGION_CATEGORY_SQL = _q("""
SELECT region, category, count(*)::BIGINT AS orders, round(sum(revenue), 2)::DOUBLE AS revenue
FROM final_orders GROUP BY 1, 2
""")

REVENUE_BY_CURRENCY_SQL = _q("""
SELECT currency, count(*)::BIGINT AS orders, round(sum(revenue), 2)::DOUBLE AS revenue,
       count(DISTINCT source_shard)::BIGINT AS shards
FROM final_orders GROUP BY 1
""")

CUSTOMER_RETENTION_SQL = _q("""
, firsts AS (
  SELECT customer, date_trunc('month', min(order_date))::DATE AS cohort
  FROM final_orders WHERE customer <> '' GROUP BY 1
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, date_trunc('month', o.order_date)::DATE AS month,
       date_diff('month', cohort, date_trunc('month', o.order_date)::DATE)::BIGINT AS months_since,
       any_value(cohort_size)::BIGINT AS cohort_size, count(DISTINCT customer)::BIGINT AS customers,
       count(DISTINCT customer) / any_value(cohort_size)::DOUBLE AS retained,
       count(*)::BIGINT AS orders, sum(o.revenue) AS revenue
FROM final_orders o JOIN firsts USING (customer) JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
""")

CUSTOMER_ACTIVITY_SQL = _q("""
SELECT customer, count(*)::BIGINT AS orders, min(order_date) AS first_order,
       max(order_date) AS last_order, round(sum(revenue), 2)::DOUBLE AS spend,
       count(DISTINCT source_shard)::BIGINT AS shards
FROM final_orders GROUP BY 1
""")

TOP_CUSTOMERS_BY_REGION_SQL = _q("""
SELECT region, rank::INT AS rank, customer, orders, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY spend DESC, customer ASC NULLS LAST) AS rank
  FROM (SELECT region, customer, count(*)::BIGINT AS orders, round(sum(revenue), 2)::DOUBLE AS spend
        FROM final_orders GROUP BY 1, 2))
WHERE rank <= 5
""")

CROSS_SHARD_DUPLICATE_IDS_SQL = _q("""
SELECT order_id, count(DISTINCT source_shard)::BIGINT AS shards,
       list_sort(list(DISTINCT source_shard)) AS source_shards,
       round(sum(revenue), 2)::DOUBLE AS revenue
FROM final_orders GROUP BY order_id HAVING count(DISTINCT source_shard) >= 2
""")

CUSTOMER_CASE_VARIANTS_SQL = _q("""
SELECT translate(customer, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS customer_key,
       list_sort(list(DISTINCT customer)) AS variants, count(*)::BIGINT AS orders,
       round(sum(revenue), 2)::DOUBLE AS spend
FROM final_orders WHERE customer IS NOT NULL AND customer <> ''
GROUP BY 1 HAVING count(DISTINCT customer) >= 2
""")

FREQUENT_CUSTOMERS_SQL = _q("""
SELECT customer, count(*)::BIGINT AS orders FROM final_orders GROUP BY customer
HAVING count(*) >= 0.01 * (SELECT count(*) FROM final_orders)
""")

DISCOVER_SHARDS_SQL = _q("""
SELECT file_path, source_shard, arrived_at,
  'w' || (1 + (row_number() OVER (ORDER BY file_path) - 1) % 3)::VARCHAR AS loaded_by,
  count(*) OVER (PARTITION BY source_shard) > 1 AS dup_name
FROM (SELECT file_path, arrived_at, regexp_extract(file_path, '[^/]*$') AS source_shard FROM shard_files)
WHERE regexp_full_match(source_shard, 'orders_shard_.*\\.csv')
""")

HEADER_LAYOUT_CENSUS_SQL = _q("""
SELECT array_to_string(l.names, ',') AS layout, count(*)::BIGINT AS files,
       bool_and(l.header_ok) AS ok, min(sf.arrived_at) AS first_seen, max(sf.arrived_at) AS last_seen
FROM layouts l LEFT JOIN shard_files sf USING (file_path)
WHERE l.header IS NOT NULL GROUP BY 1
""")

NORMALIZE_TEXT_SQL = _q("""
SELECT file_path, line_no, trim(order_id, ' ') AS order_id, upper(trim(region, ' ')) AS region,
       lower(trim(category, ' ')) AS category, trim(customer, ' ') AS customer,
       nullif(upper(trim(currency, ' ')), '') AS currency
FROM shard_rows
""")

PARSE_DATES_SQL = _q("""
SELECT r.file_path, r.line_no, r.order_date AS order_date_text, t.order_date
FROM shard_rows r JOIN typed t USING (file_path, line_no)
""")

PARSE_QUANTITY_SQL = _q("""
SELECT r.file_path, r.line_no, r.quantity AS quantity_text, t.quantity
FROM shard_rows r JOIN typed t USING (file_path, line_no)
""")

PARSE_PRICE_SQL = _q("""
SELECT r.file_path, r.line_no, r.unit_price AS unit_price_text, t.unit_price
FROM shard_rows r JOIN typed t USING (file_path, line_no)
""")

DEFAULT_CURRENCY_SQL = _q("SELECT file_path, line_no, currency FROM typed")

VALIDATE_ORDERS_SQL = _q("SELECT file_path, line_no, len(reasons) = 0 AS is_valid, reasons FROM typed")

DERIVE_REVENUE_SQL = _q("SELECT file_path, line_no, quantity, unit_price, revenue FROM valid")

DEDUP_FIRST_PER_SHARD_SQL = _q("""
SELECT file_path, order_id, line_no, order_date, region, category, customer, quantity, unit_price, currency
FROM ranked WHERE rn = 1
""")

_LISTED_OK = "file_path IN (SELECT file_path FROM header_check WHERE ok)"

DATE_FORMAT_MIX_SQL = _q(rf"""
SELECT r.file_path,
  CASE WHEN r.order_date IS NULL OR trim(r.order_date, ' ') = '' THEN 'blank'
       WHEN t.order_date IS NULL THEN 'unparsed'
       WHEN regexp_full_match(trim(r.order_date, ' '), '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN 'ymd'
       WHEN regexp_full_match(trim(r.order_date, ' '), '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN 'mdy'
       ELSE 'dmy' END AS format,
  count(*)::BIGINT AS rows
FROM shard_rows r JOIN typed t USING (file_path, line_no)
WHERE r.{_LISTED_OK} GROUP BY 1, 2
""")

PRICE_FORMAT_MIX_SQL = _q(rf"""
SELECT file_path,
  CASE WHEN unit_price IS NULL OR trim(unit_price, ' ') = '' THEN 'blank'
       WHEN starts_with(trim(unit_price, ' '), '$') THEN 'dollar'
       WHEN regexp_matches(trim(unit_price, ' '), '^[A-Za-z]{{3}} ') THEN 'code_prefix'
       WHEN contains(trim(unit_price, ' '), ',') AND NOT contains(trim(unit_price, ' '), '.') THEN 'decimal_comma'
       WHEN regexp_full_match(trim(unit_price, ' '), '[0-9]*\.?[0-9]*')
            AND regexp_matches(trim(unit_price, ' '), '[0-9]') THEN 'plain'
       ELSE 'other' END AS form,
  count(*)::BIGINT AS rows
FROM shard_rows WHERE {_LISTED_OK} GROUP BY 1, 2
""")

AMBIGUOUS_DATES_SQL = _q(rf"""
SELECT hc.file_path, coalesce(a.dated, 0)::BIGINT AS dated, coalesce(a.ambiguous, 0)::BIGINT AS ambiguous,
  CASE WHEN coalesce(a.dated, 0) > 0 THEN a.ambiguous / a.dated END AS share
FROM header_check hc LEFT JOIN (
  SELECT r.file_path, count(t.order_date) AS dated,
    count(*) FILTER (
      (regexp_full_match(trim(r.order_date, ' '), '(\d{{1,2}})/(\d{{1,2}})/\d{{4}}')
       OR regexp_full_match(trim(r.order_date, ' '), '(\d{{1,2}})-(\d{{1,2}})-\d{{4}}'))
      AND try_cast(regexp_extract(trim(r.order_date, ' '), '^(\d+)[/-](\d+)', 1) AS INT) BETWEEN 1 AND 12
      AND try_cast(regexp_extract(trim(r.order_date, ' '), '^(\d+)[/-](\d+)', 2) AS INT) BETWEEN 1 AND 12
      AND try_cast(regexp_extract(trim(r.order_date, ' '), '^(\d+)[/-](\d+)', 1) AS INT)
          <> try_cast(regexp_extract(trim(r.order_date, ' '), '^(\d+)[/-](\d+)', 2) AS INT)) AS ambiguous
  FROM shard_rows r JOIN typed t USING (file_path, line_no) GROUP BY 1) a USING (file_path)
WHERE hc.ok
""")

REJECT_REASONS_BY_FILE_SQL = _q(f"""
SELECT * FROM (
  SELECT file_path, source_shard, reason, count(*)::BIGINT AS rows
  FROM (SELECT file_path, source_shard, unnest(reasons) AS reason FROM typed WHERE {_LISTED_OK})
  GROUP BY 1, 2, 3
  UNION ALL
  SELECT file_path, source_shard, 'duplicate', rows_dupe FROM file_audit WHERE {_LISTED_OK}
  UNION ALL
  SELECT file_path, regexp_extract(file_path, '[^/]*$'), 'malformed', count(*)::BIGINT
  FROM line_kinds WHERE kind = 'malformed' AND header_ok AND {_LISTED_OK} GROUP BY 1, 2
) WHERE rows > 0
""")

DUPLICATE_COPIES_REPORT_SQL = _q(f"""
SELECT file_path, order_id, count(*)::BIGINT AS copies, count(DISTINCT order_date)::BIGINT AS dates,
       sum(revenue) FILTER (rn = 1) AS kept_revenue, sum(revenue) FILTER (rn > 1) AS dropped_revenue
FROM ranked WHERE {_LISTED_OK} GROUP BY 1, 2 HAVING count(*) >= 2
""")

_LOADS = """
loads AS (
  SELECT o.request_id, o.run_id, o.file_path, o.source_shard, o.loaded_by,
         a.rows_in, a.rows_loaded, a.rows_rejected, a.rows_dupe
  FROM outcomes o JOIN file_audit a USING (file_path) WHERE o.error IS NULL
)
"""

LOADER_TOTALS_SQL = _q("," + _LOADS + """
SELECT run_id, loaded_by, count(*)::BIGINT AS shards, sum(rows_loaded)::BIGINT AS rows_loaded
FROM loads GROUP BY 1, 2
""")

RUN_SUMMARY_SQL = _q("," + _LOADS + """
SELECT o.run_id, count(*)::BIGINT AS requests, count(*) FILTER (o.error IS NULL)::BIGINT AS loaded,
  count(*) FILTER (o.error IS NOT NULL)::BIGINT AS failed,
  coalesce(max(s.rows_in), 0)::BIGINT AS rows_in, coalesce(max(s.rows_loaded), 0)::BIGINT AS rows_loaded,
  coalesce(max(s.rows_rejected), 0)::BIGINT AS rows_rejected, coalesce(max(s.rows_dupe), 0)::BIGINT AS rows_dupe,
  min(o.requested_at) AS first_request, max(o.requested_at) AS last_request
FROM outcomes o LEFT JOIN (
  SELECT run_id, sum(rows_in) AS rows_in, sum(rows_loaded) AS rows_loaded,
         sum(rows_rejected) AS rows_rejected, sum(rows_dupe) AS rows_dupe
  FROM loads GROUP BY 1) s USING (run_id)
GROUP BY o.run_id
""")

EMPTIED_SHARDS_SQL = _q("," + _LOADS + """
, last AS (
  SELECT source_shard, arg_max(file_path, run_id) AS last_file, max(run_id) AS last_run,
         arg_max(rows_loaded, run_id) AS last_rows, arg_max(rows_in, run_id) AS rows_in
  FROM loads GROUP BY 1
)
SELECT l.source_shard, l.last_file, l.last_run,
       (SELECT arg_max(p.rows_loaded, p.run_id) FROM loads p
        WHERE p.source_shard = l.source_shard AND p.run_id < l.last_run AND p.rows_loaded > 0)::BIGINT AS prior_rows,
       l.rows_in::BIGINT AS rows_in
FROM last l
WHERE l.last_rows = 0 AND EXISTS (SELECT 1 FROM loads p WHERE p.source_shard = l.source_shard
                                  AND p.run_id < l.last_run AND p.rows_loaded > 0)
""")

SHARD_DELIVERY_HISTORY_SQL = _q("""
SELECT d.source_shard, d.deliveries, d.first_arrival, d.last_arrival,
       coalesce(ld.loads, 0)::BIGINT AS loads, w.file_path AS current_file,
       CASE WHEN w.file_path IS NOT NULL THEN w.file_path = d.latest_file END AS current_is_latest
FROM (SELECT regexp_extract(file_path, '[^/]*$') AS source_shard, count(*)::BIGINT AS deliveries,
             min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
             arg_max(file_path, strftime(arrived_at, '%Y-%m-%d %H:%M:%S.%f') || file_path) AS latest_file
      FROM shard_files GROUP BY 1) d
LEFT JOIN (SELECT source_shard, count(*) AS loads FROM outcomes WHERE error IS NULL GROUP BY 1) ld USING (source_shard)
LEFT JOIN winners w USING (source_shard)
""")

ORDER_ARRIVAL_LAG_SQL = _q("""
SELECT o.source_shard, sf.arrived_at::DATE AS arrived, min(o.order_date) AS first_order,
       max(o.order_date) AS last_order,
       count(*) FILTER (o.order_date < sf.arrived_at::DATE - INTERVAL 30 DAY)::BIGINT AS late,
       count(*) FILTER (o.order_date > sf.arrived_at::DATE)::BIGINT AS after
FROM final_orders o JOIN winners w USING (source_shard) JOIN shard_files sf ON sf.file_path = w.file_path
GROUP BY 1, 2
""")

RELOAD_CHANGES_SQL = _q("""
, pairs AS (
  SELECT * FROM (
    SELECT request_id, run_id, source_shard, file_path,
           lag(file_path) OVER (PARTITION BY source_shard ORDER BY run_id) AS prev_file
    FROM outcomes WHERE error IS NULL) WHERE prev_file IS NOT NULL
),
old AS (SELECT p.request_id, c.* EXCLUDE (file_path, source_shard) FROM pairs p JOIN clean c ON c.file_path = p.prev_file),
new AS (SELECT p.request_id, c.* EXCLUDE (file_path, source_shard) FROM pairs p JOIN clean c ON c.file_path = p.file_path),
diff AS (
  SELECT coalesce(o.request_id, n.request_id) AS request_id, coalesce(o.order_id, n.order_id) AS order_id,
    CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed'
         WHEN (o.order_date, o.region, o.category, o.customer, o.quantity, o.unit_price, o.currency, o.revenue)
              IS DISTINCT FROM (n.order_date, n.region, n.category, n.customer, n.quantity, n.unit_price, n.currency, n.revenue)
         THEN 'changed' END AS change
  FROM old o FULL JOIN new n ON o.request_id = n.request_id AND o.order_id = n.order_id
)
SELECT d.request_id, p.run_id, p.source_shard, d.order_id, d.change
FROM diff d JOIN pairs p USING (request_id) WHERE d.change IS NOT NULL
""")

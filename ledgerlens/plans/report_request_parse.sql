-- Route and typed parameters of every logged request, and whether the service accepts it.
WITH base AS (
  SELECT request_id, path, body,
         regexp_extract(path, '^([^?]*)', 1) AS p,
         CASE WHEN strpos(path, '?') > 0 THEN substr(path, strpos(path, '?') + 1) ELSE '' END AS q
  FROM report_requests
), routed AS (
  SELECT *,
    CASE WHEN p = '/graph/nodes' THEN 'nodes'
         WHEN starts_with(p, '/graph/node/') THEN 'node'
         WHEN p = '/graph/transactions' THEN 'transactions'
         WHEN p = '/graph/filter' THEN 'filter'
         WHEN p = '/analytics/top_nodes' THEN 'top_nodes'
         ELSE 'unknown' END AS route,
    body IS NOT NULL AND NOT coalesce(json_valid(body), false) AS bad_body
  FROM base
), raw AS (
  SELECT *,
    CASE WHEN body IS NOT NULL THEN (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.start_date') END)
         WHEN regexp_matches(q, '(^|&)start_date=') THEN regexp_extract(q, '(?:^|&)start_date=([^&]*)', 1) END AS s_start,
    CASE WHEN body IS NOT NULL THEN (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.end_date') END)
         WHEN regexp_matches(q, '(^|&)end_date=') THEN regexp_extract(q, '(?:^|&)end_date=([^&]*)', 1) END AS s_end,
    CASE WHEN body IS NOT NULL THEN (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.limit') END)
         WHEN regexp_matches(q, '(^|&)limit=') THEN regexp_extract(q, '(?:^|&)limit=([^&]*)', 1) END AS s_limit,
    CASE WHEN body IS NOT NULL THEN (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.chain') END)
         WHEN regexp_matches(q, '(^|&)chain=') THEN regexp_extract(q, '(?:^|&)chain=([^&]*)', 1) END AS s_chain,
    CASE WHEN body IS NOT NULL THEN (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.batch_quant_weight') END)
         WHEN regexp_matches(q, '(^|&)batch_quant_weight=') THEN regexp_extract(q, '(?:^|&)batch_quant_weight=([^&]*)', 1) END AS s_wb,
    CASE WHEN body IS NOT NULL THEN (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.tx_count_weight') END)
         WHEN regexp_matches(q, '(^|&)tx_count_weight=') THEN regexp_extract(q, '(?:^|&)tx_count_weight=([^&]*)', 1) END AS s_wc,
    CASE WHEN body IS NOT NULL THEN (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.tx_amount_weight') END)
         WHEN regexp_matches(q, '(^|&)tx_amount_weight=') THEN regexp_extract(q, '(?:^|&)tx_amount_weight=([^&]*)', 1) END AS s_wa
  FROM routed
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s_start, '%Y-%m-%d') AS DATE) END AS d_start,
    CASE WHEN regexp_full_match(s_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(s_end, '%Y-%m-%d') AS DATE) END AS d_end,
    CASE WHEN regexp_full_match(trim(s_limit), '[+-]?[0-9]+') THEN TRY_CAST(trim(s_limit) AS INTEGER) END AS n_limit,
    CASE WHEN regexp_full_match(trim(s_wb), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(s_wb) AS DOUBLE) END AS n_wb,
    CASE WHEN regexp_full_match(trim(s_wc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(s_wc) AS DOUBLE) END AS n_wc,
    CASE WHEN regexp_full_match(trim(s_wa), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(s_wa) AS DOUBLE) END AS n_wa
  FROM raw
), judged AS (
  SELECT *,
    NOT (bad_body OR route = 'unknown'
      OR (route IN ('transactions', 'filter', 'top_nodes') AND s_start IS NOT NULL AND d_start IS NULL)
      OR (route IN ('transactions', 'filter', 'top_nodes') AND s_end IS NOT NULL AND d_end IS NULL)
      OR (route = 'nodes' AND s_limit IS NOT NULL AND n_limit IS NULL)
      OR (route = 'top_nodes' AND s_wb IS NOT NULL AND n_wb IS NULL)
      OR (route = 'top_nodes' AND s_wc IS NOT NULL AND n_wc IS NULL)
      OR (route = 'top_nodes' AND s_wa IS NOT NULL AND n_wa IS NULL)) AS valid
  FROM typed
)
SELECT request_id, route,
  CASE WHEN valid AND route = 'node' THEN substr(path, 13) END AS address,
  CASE WHEN valid AND route = 'filter' THEN s_chain END AS chain,
  CASE WHEN valid AND route IN ('transactions', 'filter', 'top_nodes') THEN d_start END AS start_date,
  CASE WHEN valid AND route IN ('transactions', 'filter', 'top_nodes') THEN d_end END AS end_date,
  CASE WHEN valid AND route = 'nodes' THEN coalesce(n_limit, 100) END AS "limit",
  CASE WHEN valid AND route = 'top_nodes' THEN coalesce(n_wb, 50.0) END AS batch_quant_weight,
  CASE WHEN valid AND route = 'top_nodes' THEN coalesce(n_wc, 50.0) END AS tx_count_weight,
  CASE WHEN valid AND route = 'top_nodes' THEN coalesce(n_wa, 50.0) END AS tx_amount_weight,
  valid
FROM judged

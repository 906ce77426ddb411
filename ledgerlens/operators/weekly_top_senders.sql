-- Per Monday-based UTC week, the ten busiest senders.
WITH dated AS (
  SELECT *, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS d
  FROM transfers WHERE "timestamp" IS NOT NULL
), weekly AS (
  SELECT date_trunc('week', d)::DATE AS week_start, fromAddress,
         count(txhash) AS tx_count, sum(amount) AS total_value
  FROM dated GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start
                 ORDER BY tx_count DESC, fromAddress ASC NULLS LAST) AS INTEGER) AS rank
  FROM weekly
)
SELECT week_start, rank, fromAddress, tx_count, total_value FROM ranked WHERE rank <= 10

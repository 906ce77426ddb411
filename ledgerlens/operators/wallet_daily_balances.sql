-- Totals received and sent up to the end of each day on which a balance moved.
WITH t AS (SELECT DISTINCT * FROM transfers),
legs AS (
  SELECT toAddress AS address, denom, "timestamp", amount AS r, 0.0::DOUBLE AS s FROM t
  UNION ALL SELECT fromAddress, denom, "timestamp", 0.0, amount FROM t
), d AS (
  SELECT address, denom, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date, sum(r) AS r, sum(s) AS s
  FROM legs WHERE address IS NOT NULL AND denom IS NOT NULL AND "timestamp" IS NOT NULL AND r IS NOT NULL AND s IS NOT NULL GROUP BY ALL
), w AS (
  SELECT address, denom, date, sum(r) OVER (PARTITION BY address, denom ORDER BY date) AS received_total,
         sum(s) OVER (PARTITION BY address, denom ORDER BY date) AS sent_total FROM d
)
SELECT *, received_total - sent_total AS balance FROM w

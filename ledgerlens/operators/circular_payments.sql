-- Circles of three wallets that some money went round within a week, by all rounds there were.
WITH m AS (
  SELECT DISTINCT denom, fromAddress AS p, toAddress AS q, "timestamp" AS t FROM transfers
  WHERE fromAddress <> toAddress AND denom IS NOT NULL AND "timestamp" IS NOT NULL AND amount > 0 AND NOT isnan(amount)
), r AS (
  SELECT x.p AS a, y.p AS b, z.p AS c, z.t AS closed
  FROM m x
  JOIN m y ON y.denom = x.denom AND y.p = x.q AND y.q <> x.p AND y.t BETWEEN x.t AND x.t + 604800000
  JOIN m z ON z.denom = x.denom AND z.p = y.q AND z.q = x.p AND z.t BETWEEN y.t AND x.t + 604800000
)
SELECT least(a, b, c) AS wallet_a,
  CASE least(a, b, c) WHEN a THEN b WHEN b THEN c ELSE a END AS wallet_b,
  CASE least(a, b, c) WHEN a THEN c WHEN b THEN a ELSE b END AS wallet_c,
  min(closed) AS first_closed_at
FROM r GROUP BY ALL

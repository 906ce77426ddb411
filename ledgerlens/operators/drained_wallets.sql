-- Runs of at least three losses, a day apart at most, that leave a tenth of the balance or less.
WITH d AS (
  SELECT DISTINCT * FROM transfers
  WHERE denom IS NOT NULL AND "timestamp" IS NOT NULL AND amount > 0 AND isfinite(amount)
    AND fromAddress IS DISTINCT FROM toAddress
), m AS (
  SELECT address, denom, t, sum(change) AS change FROM (
    SELECT toAddress AS address, denom, "timestamp" AS t, amount AS change FROM d
    UNION ALL SELECT fromAddress, denom, "timestamp", -amount FROM d
  ) WHERE address IS NOT NULL GROUP BY ALL HAVING sum(change) <> 0
), b AS (
  SELECT *, sum(change) OVER w AS balance,
    CASE WHEN change < 0 AND lag(change) OVER w < 0 AND t - lag(t) OVER w <= 86400000 THEN 0 ELSE 1 END AS begins
  FROM m WINDOW w AS (PARTITION BY address, denom ORDER BY t)
), r AS (
  SELECT *, sum(begins) OVER (PARTITION BY address, denom ORDER BY t) AS run FROM b
)
SELECT address, denom, min(t) AS started_at, max(t) AS ended_at, count(*) AS moves,
  arg_min(balance - change, t) AS balance_before, arg_max(balance, t) AS balance_after
FROM r WHERE change < 0
GROUP BY address, denom, run
HAVING count(*) >= 3 AND arg_min(balance - change, t) > 0 AND arg_max(balance, t) <= 0.1 * arg_min(balance - change, t)

-- Earliest arrival of money that left one wallet, over trails in time order.
WITH RECURSIVE m AS (
  SELECT DISTINCT fromAddress AS a, toAddress AS b, "timestamp" AS t FROM transfers
  WHERE fromAddress IS NOT NULL AND toAddress IS NOT NULL AND amount > 0 AND NOT isnan(amount) AND "timestamp" >= 1744588800000
), trail(address, t) AS (
  SELECT b, t FROM m WHERE a = 'kestrel.kefwc54syruxn'
  UNION SELECT m.b, m.t FROM trail JOIN m ON m.a = trail.address AND m.t >= trail.t
)
SELECT address, min(t) AS reached_at FROM trail WHERE address <> 'kestrel.kefwc54syruxn' GROUP BY address

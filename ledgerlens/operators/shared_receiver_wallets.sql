-- Pairs of senders whose sets of at least five receivers overlap by half or more.
WITH paid AS (
  SELECT DISTINCT fromAddress AS a, toAddress AS r FROM transfers
  WHERE fromAddress IS NOT NULL AND toAddress IS NOT NULL AND fromAddress <> toAddress
), sizes AS (
  SELECT a, count(*) AS n FROM paid GROUP BY a HAVING count(*) >= 5
), common AS (
  SELECT x.a AS address_a, y.a AS address_b, count(*) AS shared
  FROM paid x JOIN paid y ON x.r = y.r AND x.a < y.a
  GROUP BY x.a, y.a
)
SELECT address_a, address_b, shared, shared / (s.n + t.n - shared) AS similarity
FROM common JOIN sizes s ON s.a = address_a JOIN sizes t ON t.a = address_b
WHERE 2 * shared >= s.n + t.n - shared

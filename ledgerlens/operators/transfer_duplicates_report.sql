-- Hashes on two or more rows, with distinct rows and exact copies among them.
WITH d AS (
  SELECT txhash, count(*) AS rows FROM transfers WHERE txhash IS NOT NULL GROUP BY txhash HAVING count(*) >= 2
), u AS (
  SELECT txhash, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM transfers WHERE txhash IS NOT NULL) GROUP BY txhash
)
SELECT d.txhash, d.rows, u.distinct_rows, d.rows - u.distinct_rows AS exact_copies
FROM d JOIN u USING (txhash)

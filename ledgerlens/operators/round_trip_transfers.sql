-- Transfers of each sender that are answered within a week in the same denomination.
WITH t AS (SELECT DISTINCT * FROM transfers WHERE fromAddress <> toAddress AND denom IS NOT NULL AND "timestamp" IS NOT NULL),
m AS (SELECT *, EXISTS (
    SELECT 1 FROM t b WHERE b.fromAddress = t.toAddress AND b.toAddress = t.fromAddress AND b.denom = t.denom
      AND b."timestamp" > t."timestamp" AND b."timestamp" <= t."timestamp" + 604800000) AS back FROM t)
SELECT fromAddress AS address, count(*) AS transfers, count(*) FILTER (WHERE back) AS returned,
       count(*) FILTER (WHERE back) / count(*) AS returned_share
FROM m GROUP BY fromAddress

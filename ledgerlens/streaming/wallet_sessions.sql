WITH steps AS (
  SELECT fromAddress AS address, toAddress, txhash, "timestamp" AS sent_at,
         "timestamp" - lag("timestamp") OVER (PARTITION BY fromAddress ORDER BY "timestamp") > 1800000 AS opens
  FROM transfers WHERE fromAddress IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, count(CASE WHEN opens THEN 1 END) OVER (PARTITION BY address ORDER BY sent_at) AS session FROM steps
)
SELECT address, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(txhash) AS transfers, count(DISTINCT toAddress) AS receivers
FROM numbered GROUP BY address, session

-- First and last UTC day each address appears, with its active days and appearances.
WITH e AS (
  SELECT fromAddress AS address, "timestamp" FROM transfers
  UNION ALL SELECT toAddress, "timestamp" FROM transfers
), d AS (
  SELECT address, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date, count(*) AS n
  FROM e WHERE address IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT address, min(date) AS first_day, max(date) AS last_day, count(*) AS days_active, sum(n) AS appearances
FROM d GROUP BY address

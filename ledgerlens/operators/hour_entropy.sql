-- Shannon entropy in bits of each sender's hour histogram.
WITH b AS (
  SELECT fromAddress, CAST(floor((("timestamp" % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) AS hour,
         count(*) AS c
  FROM transfers GROUP BY 1, 2
), p AS (
  SELECT fromAddress, c / sum(c) OVER (PARTITION BY fromAddress) AS p FROM b
)
SELECT fromAddress, 0.0 - sum(p * log2(p)) AS hour_entropy FROM p GROUP BY fromAddress

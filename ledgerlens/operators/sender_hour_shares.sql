-- Share of each sender's rows per UTC hour.
WITH b AS (
  SELECT fromAddress, CAST(floor((("timestamp" % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) AS hour,
         count(*) AS count
  FROM transfers GROUP BY 1, 2
)
SELECT fromAddress, hour, count, CAST(sum(count) OVER (PARTITION BY fromAddress) AS BIGINT) AS total,
       count / sum(count) OVER (PARTITION BY fromAddress) AS probability
FROM b

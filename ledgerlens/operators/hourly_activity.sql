-- Transactions per UTC hour of day of the epoch-ms timestamp.
SELECT CAST(floor((("timestamp" % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) AS hour,
       count(txhash) AS tx_count
FROM transfers
GROUP BY 1
ORDER BY 1 NULLS LAST

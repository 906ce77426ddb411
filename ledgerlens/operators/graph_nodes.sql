-- The first 100 senders by transaction count.
SELECT fromAddress, count(txhash) AS tx_count, sum(amount) AS total_value, avg(amount) AS avg_value
FROM transfers
GROUP BY fromAddress
ORDER BY tx_count DESC, fromAddress ASC NULLS LAST
LIMIT 100

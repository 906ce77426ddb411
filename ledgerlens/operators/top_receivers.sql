-- The ten receivers with the most transactions.
SELECT toAddress, count(txhash) AS tx_count, sum(amount) AS total_value
FROM transfers
GROUP BY toAddress
ORDER BY tx_count DESC, toAddress ASC NULLS LAST
LIMIT 10

-- The ten senders with the most transactions.
SELECT fromAddress, count(txhash) AS tx_count, sum(amount) AS total_value
FROM transfers
GROUP BY fromAddress
ORDER BY tx_count DESC, fromAddress ASC NULLS LAST
LIMIT 10

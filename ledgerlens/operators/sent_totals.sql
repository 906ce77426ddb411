-- Outgoing count and amount per sender.
SELECT fromAddress, count(txhash) AS sent_tx_count, sum(amount) AS total_sent FROM transfers GROUP BY fromAddress

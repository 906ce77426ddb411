-- Cross-chain outgoing count and amount per sender.
SELECT fromAddress, count(txhash) AS external_sent_tx_count, sum(amount) AS external_sent_tx_amount
FROM transfers WHERE fromChain IS NOT NULL AND toChain IS NOT NULL AND fromChain <> toChain
GROUP BY fromAddress

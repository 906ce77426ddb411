-- Cross-chain incoming count and amount per receiver.
SELECT toAddress, count(txhash) AS external_recv_tx_count, sum(amount) AS external_recv_tx_amount
FROM transfers WHERE fromChain IS NOT NULL AND toChain IS NOT NULL AND fromChain <> toChain
GROUP BY toAddress

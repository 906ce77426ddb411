-- Incoming count and amount per receiver.
SELECT toAddress, count(txhash) AS recv_tx_count, sum(amount) AS total_received FROM transfers GROUP BY toAddress

-- Distinct senders per receiver.
SELECT toAddress, count(DISTINCT fromAddress) AS counterparty_count_recv FROM transfers GROUP BY toAddress

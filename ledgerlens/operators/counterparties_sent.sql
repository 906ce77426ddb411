-- Distinct receivers per sender.
SELECT fromAddress, count(DISTINCT toAddress) AS counterparty_count_sent FROM transfers GROUP BY fromAddress

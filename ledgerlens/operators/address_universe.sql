-- Every sender or receiver once.
SELECT fromAddress AS address FROM transfers UNION SELECT toAddress FROM transfers

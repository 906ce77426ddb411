-- Transfers dated 2025-03-10 to 2025-03-16, inclusive, in UTC.
SELECT * FROM (SELECT txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom, fromChain, fromChainId, toChain, toChainId, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date FROM transfers)
WHERE date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'

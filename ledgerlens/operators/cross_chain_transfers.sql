-- Transfers whose two chains are present and differ.
SELECT txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom, fromChain, fromChainId, toChain, toChainId, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date FROM transfers
WHERE fromChain IS NOT NULL AND toChain IS NOT NULL AND fromChain <> toChain

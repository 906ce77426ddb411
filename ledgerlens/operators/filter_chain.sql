-- Transfers whose source or destination chain is 'orvane'.
SELECT txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom, fromChain, fromChainId, toChain, toChainId, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date FROM transfers
WHERE fromChain = 'orvane' OR toChain = 'orvane'

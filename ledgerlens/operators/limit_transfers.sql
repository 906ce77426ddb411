-- The first 1000 transfers in the stable order.
SELECT txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom, fromChain, fromChainId, toChain, toChainId, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date FROM transfers
ORDER BY "timestamp", txhash, fromAddress, toAddress, amount, type, denom, dpDenom,
         fromChain, fromChainId, toChain, toChainId
LIMIT 1000

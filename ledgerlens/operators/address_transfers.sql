-- The first hundred transfers of the busiest wallet.
SELECT txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom, fromChain, fromChainId, toChain, toChainId, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date FROM transfers
WHERE fromAddress = 'kestrel.fpbwaiudwqenf' OR toAddress = 'kestrel.fpbwaiudwqenf'
ORDER BY "timestamp", txhash, fromAddress, toAddress, amount, type, denom, dpDenom,
         fromChain, fromChainId, toChain, toChainId
LIMIT 100

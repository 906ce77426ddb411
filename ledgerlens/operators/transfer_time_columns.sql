-- Each transfer with its UTC date and hour of day.
SELECT txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom, fromChain, fromChainId, toChain, toChainId,
       DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date,
       CAST(floor((("timestamp" % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) AS hour
FROM transfers

-- Transfers dated 2025-04-01 to 2025-04-07 touching chain 'kestrel'.
SELECT * FROM (SELECT txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom, fromChain, fromChainId, toChain, toChainId, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date FROM transfers)
WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-04-07'
  AND (fromChain = 'kestrel' OR toChain = 'kestrel')

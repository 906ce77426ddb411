-- Every transfer with its hash cut to five characters.
SELECT left(txhash, 5) AS txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom,
       fromChain, fromChainId, toChain, toChainId
FROM transfers

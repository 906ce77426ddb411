-- Counts and amounts per (source chain, destination chain).
SELECT fromChain, toChain, count(txhash) AS tx_count, sum(amount) AS total_amount,
       coalesce(fromChain IS NOT NULL AND toChain IS NOT NULL AND fromChain <> toChain, false) AS external
FROM transfers
GROUP BY fromChain, toChain

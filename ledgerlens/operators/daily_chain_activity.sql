-- Per UTC day and source chain: transactions, amount and distinct senders.
SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date, fromChain,
       count(txhash) AS tx_count, sum(amount) AS total_sent, count(DISTINCT fromAddress) AS distinct_senders
FROM transfers
GROUP BY 1, 2

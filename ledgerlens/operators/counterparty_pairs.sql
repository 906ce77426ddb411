-- One row per (sender, receiver) pair with counts, amounts and first and last times.
SELECT fromAddress, toAddress, count(txhash) AS tx_count, sum(amount) AS total_amount,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM transfers
WHERE fromAddress IS NOT NULL AND toAddress IS NOT NULL
GROUP BY fromAddress, toAddress

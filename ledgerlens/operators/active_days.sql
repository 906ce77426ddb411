-- Distinct UTC dates each address sent on.
SELECT fromAddress, count(DISTINCT DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS active_days_count FROM transfers GROUP BY fromAddress

-- Per source chain and registered ticker, transactions and volume in display units.
WITH b AS (
  SELECT fromChain, denom, count(txhash) AS tx_count, sum(amount) AS base_amount, count(*) AS rows
  FROM transfers GROUP BY fromChain, denom
), j AS (
  SELECT b.*, d.denom IS NOT NULL AS known, d.display_denom, d.exponent
  FROM b LEFT JOIN denoms d ON b.denom = d.denom
)
SELECT fromChain, CASE WHEN known THEN display_denom END AS display_denom,
       sum(CASE WHEN known THEN tx_count END) AS tx_count,
       sum(CASE WHEN known THEN base_amount / pow(10.0, exponent) END) AS display_amount,
       sum(CASE WHEN NOT known THEN rows END) AS unregistered_rows
FROM j GROUP BY 1, 2

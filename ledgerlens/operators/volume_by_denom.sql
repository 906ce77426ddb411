-- Volume per denomination, with display units for registered denominations.
WITH v AS (
  SELECT denom, count(txhash) AS tx_count, sum(amount) AS base_amount FROM transfers GROUP BY denom
)
SELECT v.denom, v.tx_count, v.base_amount, d.denom IS NOT NULL AS known,
       d.display_denom, v.base_amount / pow(10.0, d.exponent) AS display_amount
FROM v LEFT JOIN denoms d ON v.denom = d.denom

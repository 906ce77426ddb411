-- The transfer log with unified spellings, derived chains and chain ids, and no re-deliveries.
WITH t AS (
  SELECT * REPLACE (
    nullif(lower(regexp_replace(fromAddress, '^\s+|\s+$', '', 'g')), '') AS fromAddress,
    nullif(lower(regexp_replace(toAddress, '^\s+|\s+$', '', 'g')), '') AS toAddress,
    nullif(lower(regexp_replace(fromChain, '^\s+|\s+$', '', 'g')), '') AS fromChain,
    nullif(lower(regexp_replace(toChain, '^\s+|\s+$', '', 'g')), '') AS toChain)
  FROM transfers
), c AS (
  SELECT * REPLACE (
    coalesce(fromChain, (SELECT min(chain) FROM chains WHERE starts_with(t.fromAddress, chain || '.'))) AS fromChain,
    coalesce(toChain, (SELECT min(chain) FROM chains WHERE starts_with(t.toAddress, chain || '.'))) AS toChain)
  FROM t
), i AS (
  SELECT c.* REPLACE (
    coalesce(fromChainId, (SELECT arg_min(chain_id, (-epoch_ms(valid_from), chain_id)) FROM chains WHERE chain = c.fromChain
      AND epoch_ms(valid_from) <= c."timestamp" AND (valid_to IS NULL OR c."timestamp" < epoch_ms(valid_to)))) AS fromChainId,
    coalesce(toChainId, (SELECT arg_min(chain_id, (-epoch_ms(valid_from), chain_id)) FROM chains WHERE chain = c.toChain
      AND epoch_ms(valid_from) <= c."timestamp" AND (valid_to IS NULL OR c."timestamp" < epoch_ms(valid_to)))) AS toChainId,
    coalesce(display_denom, dpDenom) AS dpDenom)
  FROM c LEFT JOIN denoms USING (denom)
)
SELECT DISTINCT txhash, fromAddress, toAddress, amount, "timestamp", type, denom, dpDenom, fromChain, fromChainId,
       toChain, toChainId, DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER) AS date
FROM i WHERE txhash IS NOT NULL AND fromAddress IS NOT NULL AND toAddress IS NOT NULL AND amount IS NOT NULL

-- Rows of the transfer log breaking each data-quality rule.
WITH t AS (
  SELECT *, make_timestamp("timestamp" * 1000) AS ts,
         CASE WHEN strpos(fromAddress, '.') > 0 THEN substr(fromAddress, 1, strpos(fromAddress, '.') - 1) END AS fp,
         CASE WHEN strpos(fromAddress, '.') > 0 THEN substr(fromAddress, strpos(fromAddress, '.') + 1) END AS fb,
         CASE WHEN strpos(toAddress, '.') > 0 THEN substr(toAddress, 1, strpos(toAddress, '.') - 1) END AS tp,
         CASE WHEN strpos(toAddress, '.') > 0 THEN substr(toAddress, strpos(toAddress, '.') + 1) END AS tb
  FROM transfers
), flags AS (
  SELECT
    txhash IS NULL AS n1, fromAddress IS NULL AS n2, toAddress IS NULL AS n3, amount IS NULL AS n4,
    "timestamp" IS NULL AS n5, type IS NULL AS n6, denom IS NULL AS n7, dpDenom IS NULL AS n8,
    fromChain IS NULL AS n9, fromChainId IS NULL AS n10, toChain IS NULL AS n11, toChainId IS NULL AS n12,
    amount = 0 AS zero_amount,
    fromAddress IS NOT NULL AND NOT coalesce(
      fp IN (SELECT chain FROM chains) AND fp = lower(fp) AND regexp_full_match(fb, '[a-z2-7]{13}'), false) AS mf,
    toAddress IS NOT NULL AND NOT coalesce(
      tp IN (SELECT chain FROM chains) AND tp = lower(tp) AND regexp_full_match(tb, '[a-z2-7]{13}'), false) AS mt,
    fromChain IS NOT NULL AND fromChain NOT IN (SELECT chain FROM chains) AS uf,
    toChain IS NOT NULL AND toChain NOT IN (SELECT chain FROM chains) AS ut,
    fromChain IS NOT NULL AND fromChainId IS NOT NULL AND "timestamp" IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM chains c WHERE c.chain = t.fromChain AND c.chain_id = t.fromChainId
        AND c.valid_from <= t.ts AND (c.valid_to IS NULL OR t.ts < c.valid_to)) AS sf,
    toChain IS NOT NULL AND toChainId IS NOT NULL AND "timestamp" IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM chains c WHERE c.chain = t.toChain AND c.chain_id = t.toChainId
        AND c.valid_from <= t.ts AND (c.valid_to IS NULL OR t.ts < c.valid_to)) AS st,
    denom IS NOT NULL AND denom NOT IN (SELECT denom FROM denoms) AS ud
  FROM t
), c AS (
  SELECT count_if(n1) c1, count_if(n2) c2, count_if(n3) c3, count_if(n4) c4, count_if(n5) c5, count_if(n6) c6,
         count_if(n7) c7, count_if(n8) c8, count_if(n9) c9, count_if(n10) c10, count_if(n11) c11, count_if(n12) c12,
         count_if(zero_amount) c13, count_if(mf) c14, count_if(mt) c15, count_if(uf) c16, count_if(ut) c17,
         count_if(sf) c18, count_if(st) c19, count_if(ud) c20
  FROM flags
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c UNPIVOT (violations FOR rule IN (
  c1 AS 'null:txhash', c2 AS 'null:fromAddress', c3 AS 'null:toAddress', c4 AS 'null:amount',
  c5 AS 'null:timestamp', c6 AS 'null:type', c7 AS 'null:denom', c8 AS 'null:dpDenom',
  c9 AS 'null:fromChain', c10 AS 'null:fromChainId', c11 AS 'null:toChain', c12 AS 'null:toChainId',
  c13 AS 'zero_amount', c14 AS 'malformed_from_address', c15 AS 'malformed_to_address',
  c16 AS 'unknown_from_chain', c17 AS 'unknown_to_chain', c18 AS 'stale_from_chain_id',
  c19 AS 'stale_to_chain_id', c20 AS 'unknown_denom'))

-- Per registered chain id: transfers sent from the chain while the id was in force, by the id they carry.
WITH p AS (SELECT DISTINCT chain, chain_id, valid_from, valid_to FROM chains),
t AS (
  SELECT fromChain, fromChainId, make_timestamp("timestamp" * 1000) AS ts
  FROM transfers WHERE fromChain IS NOT NULL AND "timestamp" IS NOT NULL
),
m AS (
  SELECT p.chain, p.chain_id, t.fromChainId
  FROM t JOIN p ON t.fromChain = p.chain AND p.valid_from <= t.ts AND (p.valid_to IS NULL OR t.ts < p.valid_to)
),
c AS (
  SELECT chain, chain_id, count(*) AS transfers,
         count_if(fromChainId = chain_id) AS with_this_id,
         count_if(fromChainId IS NOT NULL AND fromChainId <> chain_id) AS with_other_id,
         count_if(fromChainId IS NULL) AS missing_id
  FROM m GROUP BY chain, chain_id
)
SELECT p.chain, p.chain_id, p.valid_from, p.valid_to,
       CAST(coalesce(c.transfers, 0) AS BIGINT) AS transfers,
       CAST(coalesce(c.with_this_id, 0) AS BIGINT) AS with_this_id,
       CAST(coalesce(c.with_other_id, 0) AS BIGINT) AS with_other_id,
       CAST(coalesce(c.missing_id, 0) AS BIGINT) AS missing_id
FROM p LEFT JOIN c ON p.chain = c.chain AND p.chain_id = c.chain_id

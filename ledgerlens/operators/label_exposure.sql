-- What each address sent to and received from counterparties of each resolved label.
WITH l AS (-- One current label per address: latest time, then source preference, then label.
WITH u AS (
  SELECT DISTINCT address, label AS raw_label, source, labeled_at FROM address_labels
), n AS (
  SELECT address, lower(regexp_replace(raw_label, '^\s+|\s+$', '', 'g')) AS label, source, labeled_at FROM u
  WHERE raw_label IS NOT NULL AND lower(regexp_replace(raw_label, '^\s+|\s+$', '', 'g')) <> ''
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY address
    ORDER BY labeled_at DESC,
             CASE source WHEN 'manual' THEN 1 WHEN 'partner_feed' THEN 2 WHEN 'heuristic' THEN 3 ELSE 4 END,
             label) AS k,
    count(DISTINCT label) OVER (PARTITION BY address) AS opinions
  FROM n
)
SELECT address, label, labeled_at, opinions, opinions > 1 AS conflicting FROM r WHERE k = 1),
legs AS (
  SELECT fromAddress AS address, toAddress AS other, txhash AS s, amount AS sa, NULL AS r, NULL AS ra FROM transfers
  UNION ALL SELECT toAddress, fromAddress, NULL, NULL, txhash, amount FROM transfers
)
SELECT legs.address, coalesce(l.label, 'unlabelled') AS counterparty_label, count(s) AS sent_tx_count,
       coalesce(sum(sa), 0) AS sent_amount, count(r) AS recv_tx_count, coalesce(sum(ra), 0) AS recv_amount
FROM legs LEFT JOIN l ON legs.other = l.address
WHERE legs.address IS NOT NULL AND other IS NOT NULL GROUP BY ALL

-- Every transfer with the labels its sender and receiver carried at its time.
WITH n AS (
  SELECT DISTINCT address, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label, source, labeled_at
  FROM address_labels WHERE lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) <> ''
), o AS (
  SELECT address, epoch_us(labeled_at) AS since, label FROM n
  QUALIFY row_number() OVER (
    PARTITION BY address, labeled_at
    ORDER BY CASE source WHEN 'manual' THEN 1 WHEN 'partner_feed' THEN 2 WHEN 'heuristic' THEN 3 ELSE 4 END, label) = 1
)
SELECT t.*,
  (SELECT max_by(o.label, o.since) FROM o WHERE o.address = t.fromAddress AND o.since <= t."timestamp" * 1000) AS sender_label,
  (SELECT max_by(o.label, o.since) FROM o WHERE o.address = t.toAddress AND o.since <= t."timestamp" * 1000) AS receiver_label
FROM transfers t

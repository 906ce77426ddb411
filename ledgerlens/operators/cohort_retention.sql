-- Weekly cohorts of addresses and how many are active again in each later week.
WITH a AS (
  SELECT DISTINCT address, CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor("timestamp" / 86400000) AS INTEGER)) AS DATE) AS week
  FROM (SELECT fromAddress AS address, "timestamp" FROM transfers UNION ALL SELECT toAddress, "timestamp" FROM transfers)
  WHERE address IS NOT NULL AND "timestamp" IS NOT NULL
), f AS (SELECT address, min(week) AS cohort_week FROM a GROUP BY address),
c AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week),
g AS (
  SELECT cohort_week, cohort_size, unnest(range(0, CAST(((SELECT max(week) FROM a) - cohort_week) / 7 AS BIGINT) + 1)) AS weeks_later FROM c
), n AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS active FROM a JOIN f USING (address) GROUP BY ALL)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS retention
FROM g LEFT JOIN n USING (cohort_week, weeks_later)

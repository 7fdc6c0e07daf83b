SELECT *, created_at::date AS created_date FROM ledger
WHERE created_at < TIMESTAMP '2026-02-01' OR created_at >= TIMESTAMP '2026-03-01'
UNION ALL
SELECT * EXCLUDE (place) FROM (
  SELECT *, created_at::date AS created_date, row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) AS place
  FROM ledger WHERE created_at >= TIMESTAMP '2026-02-01' AND created_at < TIMESTAMP '2026-03-01'
) WHERE place = 1

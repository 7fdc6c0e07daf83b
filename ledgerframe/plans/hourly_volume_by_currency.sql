WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
)
SELECT date_trunc('hour', created_at) AS hour_start, upper(trim(currency)) AS currency,
       count(*) AS transaction_count, sum(amount_kzt) AS volume_kzt
FROM cur WHERE status = 'completed'
GROUP BY 1, 2

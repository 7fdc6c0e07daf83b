WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), daily AS (
  SELECT CAST(created_at AS DATE) AS transaction_date, type, status,
         count(*) AS transaction_count,
         sum(amount_kzt) AS total_volume_kzt,
         round(avg(amount_kzt), 2) AS avg_amount_kzt
  FROM cur WHERE status = 'completed'
  GROUP BY 1, 2, 3
), windowed AS (
  SELECT *,
         sum(total_volume_kzt) OVER (PARTITION BY type ORDER BY transaction_date) AS running_total_kzt,
         lag(total_volume_kzt) OVER (PARTITION BY type ORDER BY transaction_date) AS previous_day_volume
  FROM daily
)
SELECT transaction_date, type, status, transaction_count, total_volume_kzt, avg_amount_kzt,
       running_total_kzt, previous_day_volume,
       CASE WHEN previous_day_volume > 0
            THEN round((total_volume_kzt - previous_day_volume) * 100.0 / previous_day_volume, 2) END
         AS day_over_day_growth_percent
FROM windowed

WITH made AS (
  SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
)
SELECT m.transaction_id, r.rate_id, m.currency, m.created_at, r.rate, round((m.amount * r.rate)::decimal(28,8), 2)::decimal(24,2) AS amount_at_rate
FROM made m LEFT JOIN fx_rates r
  ON upper(trim(r.from_currency)) = upper(trim(m.currency)) AND upper(trim(r.to_currency)) = 'KZT'
 AND m.created_at >= r.valid_from AND (r.valid_to IS NULL OR m.created_at <= r.valid_to)

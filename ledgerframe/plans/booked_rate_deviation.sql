WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), c AS (
  SELECT transaction_id, upper(trim(currency)) AS currency, exchange_rate, created_at FROM cur
  WHERE currency IS NOT NULL AND upper(trim(currency)) <> 'KZT'
), v AS (
  SELECT c.*, (SELECT r.rate FROM fx_rates r
               WHERE upper(trim(r.from_currency)) = c.currency AND upper(trim(r.to_currency)) = 'KZT'
                 AND r.valid_from <= c.created_at AND (r.valid_to IS NULL OR c.created_at <= r.valid_to)
               ORDER BY r.valid_from DESC, r.rate_id DESC LIMIT 1) AS valid_rate
  FROM c
)
SELECT transaction_id, currency, exchange_rate, valid_rate,
       round((exchange_rate - valid_rate) * 100 / valid_rate, 2) AS deviation_pct
FROM v
WHERE valid_rate IS NULL OR abs((exchange_rate - valid_rate) * 100 / valid_rate) > 2

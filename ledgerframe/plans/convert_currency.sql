WITH cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), picked AS (
  SELECT c.transaction_id,
         (SELECT r.rate FROM fx_rates r
          WHERE upper(trim(r.from_currency)) = upper(trim(c.currency)) AND upper(trim(r.to_currency)) = 'USD'
            AND r.valid_from <= c.created_at AND (r.valid_to IS NULL OR c.created_at <= r.valid_to)
          ORDER BY r.valid_from DESC, r.rate_id DESC LIMIT 1) AS looked
  FROM cur c
)
SELECT c.transaction_id, c.currency, c.amount,
       CASE WHEN c.currency IS NULL THEN NULL
            WHEN upper(trim(c.currency)) = 'USD' THEN 1 ELSE p.looked END AS rate,
       round(c.amount * CASE WHEN c.currency IS NULL THEN NULL
            WHEN upper(trim(c.currency)) = 'USD' THEN 1 ELSE p.looked END, 2) AS amount_converted,
       (CASE WHEN c.currency IS NULL THEN NULL
            WHEN upper(trim(c.currency)) = 'USD' THEN 1 ELSE p.looked END) IS NOT NULL AS has_rate
FROM cur c JOIN picked p USING (transaction_id)

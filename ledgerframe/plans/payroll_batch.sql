WITH items AS (
  SELECT b.batch_id, b.submitted_at, upper(regexp_replace(b.company_account_number, '\s', '', 'g')) AS k,
         CAST(u.pos - 1 AS INTEGER) AS position,
         json_extract_string(u.elem, '$.iin') AS iin,
         TRY_CAST(json_extract_string(u.elem, '$.amount') AS DECIMAL(15,2)) AS amount
  FROM payroll_batches b,
       LATERAL (SELECT unnest(CAST(json(b.payments) AS JSON[])) AS elem,
                       generate_subscripts(CAST(json(b.payments) AS JSON[]), 1) AS pos) u
), company AS (
  SELECT upper(regexp_replace(account_number, '\s', '', 'g')) AS k, account_id, upper(trim(currency)) AS currency, balance
  FROM accounts
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(account_number, '\s', '', 'g')) ORDER BY account_id) = 1
), batches AS (
  SELECT b.batch_id,
         EXISTS (SELECT 1 FROM payroll_batches o
                 WHERE upper(regexp_replace(o.company_account_number, '\s', '', 'g'))
                     = upper(regexp_replace(b.company_account_number, '\s', '', 'g'))
                   AND (o.submitted_at < b.submitted_at OR (o.submitted_at = b.submitted_at AND o.batch_id < b.batch_id)))
           AS in_progress,
         c.account_id AS company_id, c.currency AS company_currency, c.balance AS company_balance,
         (SELECT bool_or(i.amount IS NULL) FROM items i WHERE i.batch_id = b.batch_id) AS malformed,
         (SELECT sum(i.amount) FROM items i WHERE i.batch_id = b.batch_id) AS total
  FROM payroll_batches b
  LEFT JOIN company c ON c.k = upper(regexp_replace(b.company_account_number, '\s', '', 'g'))
), coded AS (
  SELECT b.*, CASE WHEN in_progress THEN 'batch_in_progress' WHEN company_id IS NULL THEN 'error7'
                   WHEN malformed THEN 'malformed_batch'
                   WHEN company_balance IS NOT NULL AND total > company_balance THEN 'err103' END AS batch_error
  FROM batches b
), payees AS (
  SELECT h.iin, upper(trim(a.currency)) AS currency, min(a.account_id) AS payee_account_id
  FROM accounts a JOIN holders h ON h.customer_id = a.customer_id
  WHERE a.is_active GROUP BY 1, 2
)
SELECT i.batch_id, i.position, i.iin, i.amount, p.payee_account_id,
       CASE WHEN c.batch_error IS NOT NULL THEN c.batch_error
            WHEN p.payee_account_id IS NULL THEN 'error8'
            WHEN i.amount <= 0 THEN 'invalid_amount' END AS error_code
FROM items i JOIN coded c USING (batch_id)
LEFT JOIN payees p ON p.iin = i.iin AND p.currency = c.company_currency

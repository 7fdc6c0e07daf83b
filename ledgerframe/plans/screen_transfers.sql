WITH dir2 AS (
  -- the lowest account_id per normalised number
  SELECT upper(regexp_replace(account_number, '\s', '', 'g')) AS k, account_id, customer_id,
         upper(trim(currency)) AS currency, balance, is_active
  FROM accounts
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(account_number, '\s', '', 'g')) ORDER BY account_id) = 1
), r AS (
  SELECT q.request_id, q.requested_at, q.amount, upper(trim(q.currency)) AS cur,
         s.account_id AS from_account_id, s.customer_id, s.currency AS s_cur, s.balance, s.is_active AS s_active,
         t.account_id AS to_account_id, t.currency AS t_cur, t.is_active AS t_active,
         lower(trim(h.status)) AS cstatus, h.daily_limit_kzt
  FROM transfer_requests q
  LEFT JOIN dir2 s ON s.k = upper(regexp_replace(q.from_account_number, '\s', '', 'g'))
  LEFT JOIN dir2 t ON t.k = upper(regexp_replace(q.to_account_number, '\s', '', 'g'))
  LEFT JOIN holders h ON h.customer_id = s.customer_id
), conv AS (
  SELECT r.*,
    CASE WHEN cur = s_cur THEN amount ELSE round(amount * (
      SELECT x.rate FROM fx_rates x WHERE upper(trim(x.from_currency)) = cur AND upper(trim(x.to_currency)) = s_cur
        AND x.valid_from <= requested_at AND (x.valid_to IS NULL OR requested_at <= x.valid_to)
      ORDER BY x.valid_from DESC, x.rate_id DESC LIMIT 1), 2) END AS debit_amount,
    CASE WHEN cur = t_cur THEN amount ELSE round(amount * (
      SELECT x.rate FROM fx_rates x WHERE upper(trim(x.from_currency)) = cur AND upper(trim(x.to_currency)) = t_cur
        AND x.valid_from <= requested_at AND (x.valid_to IS NULL OR requested_at <= x.valid_to)
      ORDER BY x.valid_from DESC, x.rate_id DESC LIMIT 1), 2) END AS credit_amount,
    CASE WHEN cur = 'KZT' THEN amount ELSE round(amount * (
      SELECT x.rate FROM fx_rates x WHERE upper(trim(x.from_currency)) = cur AND upper(trim(x.to_currency)) = 'KZT'
        AND x.valid_from <= requested_at AND (x.valid_to IS NULL OR requested_at <= x.valid_to)
      ORDER BY x.valid_from DESC, x.rate_id DESC LIMIT 1), 2) END AS amount_kzt
  FROM r
), cur_l AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), debits AS (
  SELECT a.customer_id, c.created_at, c.amount_kzt FROM cur_l c JOIN accounts a ON a.account_id = c.from_account_id
  WHERE c.status = 'completed'
), judged AS (
  SELECT conv.*,
    coalesce((SELECT sum(d.amount_kzt) FROM debits d WHERE d.customer_id = conv.customer_id
              AND CAST(d.created_at AS DATE) = CAST(conv.requested_at AS DATE) AND d.created_at < conv.requested_at), 0)
      AS outflow
  FROM conv
)
SELECT request_id,
  CASE WHEN from_account_id IS NULL OR NOT coalesce(s_active, false) THEN 'error1'
       WHEN to_account_id IS NULL OR NOT coalesce(t_active, false) THEN 'error2'
       WHEN coalesce(cstatus, '') <> 'active' THEN 'error3'
       WHEN debit_amount IS NULL THEN 'error5'
       WHEN balance IS NOT NULL AND debit_amount > balance THEN 'error4'
       WHEN credit_amount IS NULL OR amount_kzt IS NULL THEN 'error5'
       WHEN daily_limit_kzt IS NOT NULL AND outflow + amount_kzt > daily_limit_kzt THEN 'error6'
       WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
  END AS error_code,
  from_account_id, to_account_id, debit_amount, credit_amount, amount_kzt
FROM judged

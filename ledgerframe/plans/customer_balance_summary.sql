WITH rate AS (
  SELECT upper(trim(from_currency)) AS cur, arg_max(rate, (valid_from, rate_id)) AS rate
  FROM fx_rates
  WHERE upper(trim(to_currency)) = 'KZT' AND valid_from <= TIMESTAMP '2026-03-15 12:00:00'
    AND (valid_to IS NULL OR TIMESTAMP '2026-03-15 12:00:00' <= valid_to)
  GROUP BY 1
), acc AS (
  SELECT a.*, CASE WHEN upper(trim(a.currency)) IN ('USD', 'EUR', 'RUB') AND r.rate IS NOT NULL
                   THEN a.balance * r.rate ELSE a.balance END AS balance_kzt
  FROM accounts a LEFT JOIN rate r ON r.cur = upper(trim(a.currency))
  WHERE a.is_active
), cur AS (
  SELECT * FROM ledger
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
), outflow AS (
  SELECT a.customer_id, sum(c.amount_kzt) AS o
  FROM cur c JOIN accounts a ON a.account_id = c.from_account_id
  WHERE c.status = 'completed' AND CAST(c.created_at AS DATE) = DATE '2026-03-15'
  GROUP BY 1
), per AS (
  SELECT h.customer_id, h.full_name, h.iin, h.status AS customer_status, count(*) AS account_count,
         string_agg(acc.account_number || ' (' || acc.currency || ': ' || CAST(acc.balance AS VARCHAR) || ')', ', '
                    ORDER BY acc.account_number || ' (' || acc.currency || ': ' || CAST(acc.balance AS VARCHAR) || ')')
           AS account_details,
         round(sum(acc.balance_kzt), 2) AS total_balance_kzt,
         h.daily_limit_kzt
  FROM holders h JOIN acc ON acc.customer_id = h.customer_id
  GROUP BY h.customer_id, h.full_name, h.iin, h.status, h.daily_limit_kzt
)
SELECT p.customer_id, p.full_name, p.iin, p.customer_status, p.account_count,
       p.account_details, p.total_balance_kzt, p.daily_limit_kzt,
       CASE WHEN p.daily_limit_kzt <> 0 THEN round(coalesce(o.o, 0) * 100 / p.daily_limit_kzt, 2) END
         AS limit_utilization_percent,
       rank() OVER (ORDER BY p.total_balance_kzt DESC NULLS FIRST) AS balance_rank
FROM per p LEFT JOIN outflow o USING (customer_id)

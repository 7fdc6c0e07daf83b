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
), per AS (
  SELECT h.customer_id, h.full_name, round(sum(acc.balance_kzt), 2) AS total_balance_kzt
  FROM holders h JOIN acc ON acc.customer_id = h.customer_id
  GROUP BY h.customer_id, h.full_name
)
SELECT * FROM (
  SELECT customer_id, full_name, total_balance_kzt,
         rank() OVER (ORDER BY total_balance_kzt DESC NULLS FIRST) AS balance_rank
  FROM per
) WHERE balance_rank <= 5

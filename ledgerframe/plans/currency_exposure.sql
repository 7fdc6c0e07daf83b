WITH rate AS (
  SELECT upper(trim(from_currency)) AS cur, arg_max(rate, (valid_from, rate_id)) AS rate
  FROM fx_rates
  WHERE upper(trim(to_currency)) = 'KZT' AND valid_from <= TIMESTAMP '2026-03-15 12:00:00'
    AND (valid_to IS NULL OR TIMESTAMP '2026-03-15 12:00:00' <= valid_to)
  GROUP BY 1
), g AS (
  SELECT upper(trim(currency)) AS currency, count(*) AS account_count, sum(balance) AS total_balance
  FROM accounts WHERE is_active GROUP BY 1
)
SELECT g.currency, g.account_count, g.total_balance,
       CASE WHEN g.currency = 'KZT' THEN 1 ELSE r.rate END AS rate,
       round(g.total_balance * CASE WHEN g.currency = 'KZT' THEN 1 ELSE r.rate END, 2) AS total_balance_kzt
FROM g LEFT JOIN rate r ON r.cur = g.currency

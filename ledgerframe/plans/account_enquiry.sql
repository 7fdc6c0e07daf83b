SELECT a.account_id, t.transaction_id,
  CASE WHEN t.from_account_id = t.to_account_id THEN 'both' WHEN t.from_account_id = a.account_id THEN 'out' ELSE 'in' END AS side,
  t.created_at, t.type, t.status, t.amount, t.currency, t.description
FROM accounts a JOIN (
  SELECT * FROM ledger QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) = 1
) t ON t.from_account_id = a.account_id OR t.to_account_id = a.account_id
WHERE upper(regexp_replace(a.account_number, '\s', '', 'g')) = 'KZ676010000000136405'

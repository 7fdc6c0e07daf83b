SELECT a.account_id, a.customer_id, a.account_number
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.from_account_id = a.account_id OR l.to_account_id = a.account_id)

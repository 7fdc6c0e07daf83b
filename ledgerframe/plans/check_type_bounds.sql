SELECT 'holders' AS table_name, 'iin' AS column_name, customer_id AS row_id, iin AS value FROM holders WHERE length(iin) > 12
UNION ALL SELECT 'holders', 'full_name', customer_id, full_name FROM holders WHERE length(full_name) > 50
UNION ALL SELECT 'holders', 'phone', customer_id, phone FROM holders WHERE length(phone) > 20
UNION ALL SELECT 'holders', 'email', customer_id, email FROM holders WHERE length(email) > 30
UNION ALL SELECT 'accounts', 'account_number', account_id, account_number FROM accounts WHERE length(account_number) > 34
UNION ALL SELECT 'accounts', 'balance', account_id, CAST(balance AS VARCHAR) FROM accounts WHERE abs(balance) >= 100000000
UNION ALL SELECT DISTINCT 'ledger', 'amount', transaction_id, CAST(amount AS VARCHAR) FROM ledger WHERE abs(amount) >= 100000000
UNION ALL SELECT DISTINCT 'ledger', 'amount_kzt', transaction_id, CAST(amount_kzt AS VARCHAR) FROM ledger
  WHERE abs(amount_kzt) >= 100000000

WITH commits AS (
  SELECT txn_id, min(seq) AS commit_seq FROM change_log WHERE op = 'COMMIT' GROUP BY txn_id
), spans AS (
  SELECT r.txn_id, r.seq AS hi,
         (SELECT max(s.seq) FROM change_log s
          WHERE s.op = 'SAVEPOINT' AND s.txn_id = r.txn_id AND s.savepoint = r.savepoint AND s.seq < r.seq) AS lo
  FROM change_log r WHERE r.op = 'ROLLBACK_TO'
), live AS (
  SELECT c.*, k.commit_seq FROM change_log c JOIN commits k USING (txn_id)
  WHERE c.op IN ('INSERT', 'UPDATE', 'DELETE') AND c.key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM spans p WHERE p.txn_id = c.txn_id AND p.lo IS NOT NULL AND c.seq > p.lo AND c.seq < p.hi)
), last AS (
  SELECT key, op, after FROM live
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY commit_seq DESC, seq DESC) = 1
), after_t AS (
  SELECT coalesce(a.account_id, l.key) AS account_id, a.customer_id, a.account_number,
         CASE WHEN l.key IS NULL THEN a.currency ELSE l.after.currency END AS currency,
         CASE WHEN l.key IS NULL THEN a.balance ELSE l.after.balance END AS balance,
         CASE WHEN l.key IS NULL THEN a.is_active ELSE l.after.is_active END AS is_active
  FROM accounts a FULL JOIN last l ON l.key = a.account_id
  WHERE l.key IS NULL OR l.op <> 'DELETE'
), b AS (SELECT account_id, customer_id, account_number, currency, balance, is_active FROM accounts)
SELECT 'accounts' AS table_name, coalesce(n.account_id, b.account_id) AS record_id,
       CASE WHEN b.account_id IS NULL THEN 'INSERT' WHEN n.account_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       CASE WHEN b.account_id IS NOT NULL THEN CAST(json_object('account_id', b.account_id, 'customer_id', b.customer_id,
            'account_number', b.account_number, 'currency', b.currency, 'balance', b.balance, 'is_active', b.is_active) AS VARCHAR) END
         AS old_values,
       CASE WHEN n.account_id IS NOT NULL THEN CAST(json_object('account_id', n.account_id, 'customer_id', n.customer_id,
            'account_number', n.account_number, 'currency', n.currency, 'balance', n.balance, 'is_active', n.is_active) AS VARCHAR) END
         AS new_values,
       'audit_job' AS changed_by, TIMESTAMP '2026-04-01 00:00:00' AS changed_at
FROM b FULL JOIN after_t n ON n.account_id = b.account_id
WHERE b.account_id IS NULL OR n.account_id IS NULL
   OR NOT (b.customer_id IS NOT DISTINCT FROM n.customer_id AND b.account_number IS NOT DISTINCT FROM n.account_number
           AND b.currency IS NOT DISTINCT FROM n.currency AND b.balance IS NOT DISTINCT FROM n.balance
           AND b.is_active IS NOT DISTINCT FROM n.is_active)

WITH commits AS (
  SELECT txn_id, min(seq) AS commit_seq, arg_min(logged_at, seq) AS committed_at
  FROM change_log WHERE op = 'COMMIT' GROUP BY txn_id
), spans AS (
  SELECT r.txn_id, r.seq AS hi,
         (SELECT max(s.seq) FROM change_log s
          WHERE s.op = 'SAVEPOINT' AND s.txn_id = r.txn_id AND s.savepoint = r.savepoint AND s.seq < r.seq) AS lo
  FROM change_log r WHERE r.op = 'ROLLBACK_TO'
), live AS (
  SELECT c.*, k.commit_seq FROM change_log c JOIN commits k USING (txn_id)
  WHERE c.op IN ('INSERT', 'UPDATE', 'DELETE') AND k.committed_at <= TIMESTAMP '2026-02-15 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM spans p WHERE p.txn_id = c.txn_id AND p.lo IS NOT NULL AND c.seq > p.lo AND c.seq < p.hi)
), last AS (
  SELECT key, op, after FROM live WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY commit_seq DESC, seq DESC) = 1
)
SELECT coalesce(a.account_id, l.key) AS account_id, a.customer_id, a.account_number,
       CASE WHEN l.key IS NULL THEN a.currency ELSE l.after.currency END AS currency,
       CASE WHEN l.key IS NULL THEN a.balance ELSE l.after.balance END AS balance,
       CASE WHEN l.key IS NULL THEN a.is_active ELSE l.after.is_active END AS is_active
FROM accounts a FULL JOIN last l ON l.key = a.account_id
WHERE l.key IS NULL OR l.op <> 'DELETE'

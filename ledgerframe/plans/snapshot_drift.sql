WITH commits AS (
  SELECT txn_id, min(seq) AS commit_seq, arg_min(logged_at, seq) AS committed_at
  FROM change_log WHERE op = 'COMMIT' GROUP BY txn_id
), spans AS (
  SELECT r.txn_id, r.seq AS hi,
         (SELECT max(s.seq) FROM change_log s
          WHERE s.op = 'SAVEPOINT' AND s.txn_id = r.txn_id AND s.savepoint = r.savepoint AND s.seq < r.seq) AS lo
  FROM change_log r WHERE r.op = 'ROLLBACK_TO'
), changes AS (
  SELECT c.*, k.commit_seq, k.committed_at FROM change_log c JOIN commits k USING (txn_id)
  WHERE c.op IN ('INSERT', 'UPDATE', 'DELETE') AND c.key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM spans p WHERE p.txn_id = c.txn_id AND p.lo IS NOT NULL AND c.seq > p.lo AND c.seq < p.hi)
), last1 AS (
  SELECT key, op, after FROM changes WHERE committed_at <= TIMESTAMP '2026-02-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY commit_seq DESC, seq DESC) = 1
), last2 AS (
  SELECT key, op, after FROM changes WHERE committed_at <= TIMESTAMP '2026-03-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY commit_seq DESC, seq DESC) = 1
), s1 AS (
  SELECT coalesce(a.account_id, l.key) AS account_id,
         CASE WHEN l.key IS NULL THEN a.currency ELSE l.after.currency END AS currency,
         CASE WHEN l.key IS NULL THEN a.balance ELSE l.after.balance END AS balance,
         CASE WHEN l.key IS NULL THEN a.is_active ELSE l.after.is_active END AS is_active
  FROM accounts a FULL JOIN last1 l ON l.key = a.account_id
  WHERE l.key IS NULL OR l.op <> 'DELETE'
), s2 AS (
  SELECT coalesce(a.account_id, l.key) AS account_id,
         CASE WHEN l.key IS NULL THEN a.currency ELSE l.after.currency END AS currency,
         CASE WHEN l.key IS NULL THEN a.balance ELSE l.after.balance END AS balance,
         CASE WHEN l.key IS NULL THEN a.is_active ELSE l.after.is_active END AS is_active
  FROM accounts a FULL JOIN last2 l ON l.key = a.account_id
  WHERE l.key IS NULL OR l.op <> 'DELETE'
), f1 AS (SELECT * FROM s1 WHERE balance > 1000000.00), f2 AS (SELECT * FROM s2 WHERE balance > 1000000.00)
SELECT coalesce(f1.account_id, f2.account_id) AS account_id,
       CASE WHEN f2.account_id IS NULL THEN 'vanished' WHEN f1.account_id IS NULL THEN 'appeared' ELSE 'changed' END AS kind,
       f1.balance AS balance_t1, f2.balance AS balance_t2
FROM f1 FULL JOIN f2 ON f1.account_id = f2.account_id
WHERE f1.account_id IS NULL OR f2.account_id IS NULL
   OR NOT (f1.balance IS NOT DISTINCT FROM f2.balance AND f1.is_active IS NOT DISTINCT FROM f2.is_active
           AND f1.currency IS NOT DISTINCT FROM f2.currency)

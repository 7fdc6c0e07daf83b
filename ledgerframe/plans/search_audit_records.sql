WITH commits AS (
  SELECT txn_id, min(seq) AS commit_seq, arg_min(logged_at, seq) AS committed_at
  FROM change_log WHERE op = 'COMMIT' GROUP BY txn_id
), spans AS (
  SELECT r.txn_id, r.seq AS hi,
         (SELECT max(s.seq) FROM change_log s
          WHERE s.op = 'SAVEPOINT' AND s.txn_id = r.txn_id AND s.savepoint = r.savepoint AND s.seq < r.seq) AS lo
  FROM change_log r WHERE r.op = 'ROLLBACK_TO'
), images AS (
  SELECT c.seq, c.key, k.committed_at, c.after
  FROM change_log c JOIN commits k USING (txn_id)
  WHERE c.op IN ('INSERT', 'UPDATE') AND c.after IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM spans p WHERE p.txn_id = c.txn_id AND p.lo IS NOT NULL AND c.seq > p.lo AND c.seq < p.hi)
), found AS (
  SELECT 'inactive_usd' AS search, * FROM images WHERE after.currency = 'USD' AND after.is_active = false
  UNION ALL SELECT 'no_balance', * FROM images WHERE after.balance IS NULL
  UNION ALL SELECT 'account_1', * FROM images WHERE key = 1
)
SELECT search, seq, key AS record_id, committed_at AS changed_at,
  json_object('account_id', key, 'balance', after.balance, 'is_active', after.is_active, 'currency', after.currency)::varchar AS new_values
FROM found

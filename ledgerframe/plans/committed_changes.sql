WITH commits AS (
  SELECT txn_id, min(seq) AS commit_seq, arg_min(logged_at, seq) AS committed_at
  FROM change_log WHERE op = 'COMMIT' GROUP BY txn_id
), spans AS (
  SELECT r.txn_id, r.seq AS hi,
         (SELECT max(s.seq) FROM change_log s
          WHERE s.op = 'SAVEPOINT' AND s.txn_id = r.txn_id AND s.savepoint = r.savepoint AND s.seq < r.seq) AS lo
  FROM change_log r WHERE r.op = 'ROLLBACK_TO'
)
SELECT c.seq, c.txn_id, c.op, c.key, c.after, k.commit_seq, k.committed_at
FROM change_log c JOIN commits k USING (txn_id)
WHERE c.op IN ('INSERT', 'UPDATE', 'DELETE')
  AND NOT EXISTS (SELECT 1 FROM spans p WHERE p.txn_id = c.txn_id AND p.lo IS NOT NULL AND c.seq > p.lo AND c.seq < p.hi)

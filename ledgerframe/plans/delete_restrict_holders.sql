SELECT h.customer_id, (SELECT count(*) FROM accounts a WHERE a.customer_id = h.customer_id) AS blocking_accounts,
       (SELECT count(*) FROM accounts a WHERE a.customer_id = h.customer_id) = 0 AS deleted
FROM holders h WHERE lower(trim(h.status)) = 'blocked'

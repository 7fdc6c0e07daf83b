SELECT 'holders' AS table_name, 'iin' AS column_name, regexp_replace(iin, '\s', '', 'g') AS value, count(*) AS n
FROM holders WHERE iin IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'accounts', 'account_number', upper(regexp_replace(account_number, '\s', '', 'g')), count(*)
FROM accounts WHERE account_number IS NOT NULL GROUP BY 3 HAVING count(*) > 1

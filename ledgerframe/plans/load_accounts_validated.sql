SELECT a.*,
       CASE WHEN a.customer_id NOT IN (SELECT customer_id FROM holders) THEN 'unknown_customer'
            WHEN (SELECT count(*) FROM accounts o WHERE o.account_number = a.account_number) > 1 THEN 'number_duplicate'
            WHEN a.currency IS NOT NULL AND a.currency NOT IN ('KZT', 'USD', 'EUR', 'RUB') THEN 'bad_currency'
       END AS rejected_rule
FROM accounts a

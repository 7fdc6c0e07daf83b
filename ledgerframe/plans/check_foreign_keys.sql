SELECT DISTINCT 'accounts.customer_id' AS relation, c.account_id AS child_id, c.customer_id AS missing_value
FROM accounts c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM holders)
UNION
SELECT DISTINCT 'ledger.from_account_id', l.transaction_id, l.from_account_id
FROM ledger l WHERE l.from_account_id IS NOT NULL AND l.from_account_id NOT IN (SELECT account_id FROM accounts)
UNION
SELECT DISTINCT 'ledger.to_account_id', l.transaction_id, l.to_account_id
FROM ledger l WHERE l.to_account_id IS NOT NULL AND l.to_account_id NOT IN (SELECT account_id FROM accounts)
UNION
SELECT DISTINCT 'staff.dept_id', s.employee_id, s.dept_id
FROM staff s WHERE s.dept_id IS NOT NULL AND s.dept_id NOT IN (SELECT dept_id FROM departments)
UNION
SELECT DISTINCT 'staff.manager_id', s.employee_id, s.manager_id
FROM staff s WHERE s.manager_id IS NOT NULL AND s.manager_id NOT IN (SELECT employee_id FROM staff)
UNION
SELECT DISTINCT 'projects.dept_id', p.project_id, p.dept_id
FROM projects p WHERE p.dept_id IS NOT NULL AND p.dept_id NOT IN (SELECT dept_id FROM departments)
UNION
SELECT DISTINCT 'assignments.employee_id', x.assignment_id, x.employee_id
FROM assignments x WHERE x.employee_id IS NOT NULL AND x.employee_id NOT IN (SELECT employee_id FROM staff)
UNION
SELECT DISTINCT 'assignments.project_id', x.assignment_id, x.project_id
FROM assignments x WHERE x.project_id IS NOT NULL AND x.project_id NOT IN (SELECT project_id FROM projects)

SELECT employee_id, hire_date,
       CAST(CASE WHEN hire_date <= DATE '2026-03-31' THEN datesub('year', hire_date, DATE '2026-03-31')
                 ELSE -datesub('year', DATE '2026-03-31', hire_date) END AS INTEGER) AS tenure_years
FROM staff

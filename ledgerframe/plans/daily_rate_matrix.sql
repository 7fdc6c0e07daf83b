WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)
), cur AS (SELECT * FROM (VALUES ('KZT'), ('USD'), ('EUR'), ('RUB')) v(c)),
grid AS (SELECT day, a.c AS from_currency, b.c AS to_currency FROM days, cur a, cur b)
SELECT g.day, g.from_currency, g.to_currency,
       CASE WHEN g.from_currency = g.to_currency THEN 1 ELSE (
         SELECT r.rate FROM fx_rates r
         WHERE upper(trim(r.from_currency)) = g.from_currency AND upper(trim(r.to_currency)) = g.to_currency
           AND r.valid_from <= g.day + INTERVAL 12 HOUR AND (r.valid_to IS NULL OR g.day + INTERVAL 12 HOUR <= r.valid_to)
         ORDER BY r.valid_from DESC, r.rate_id DESC LIMIT 1) END AS rate,
       CASE WHEN g.from_currency = g.to_currency THEN NULL ELSE (
         SELECT r.rate_id FROM fx_rates r
         WHERE upper(trim(r.from_currency)) = g.from_currency AND upper(trim(r.to_currency)) = g.to_currency
           AND r.valid_from <= g.day + INTERVAL 12 HOUR AND (r.valid_to IS NULL OR g.day + INTERVAL 12 HOUR <= r.valid_to)
         ORDER BY r.valid_from DESC, r.rate_id DESC LIMIT 1) END AS rate_id
FROM grid g

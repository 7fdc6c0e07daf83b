SELECT a.rate_id AS rate_id_a, b.rate_id AS rate_id_b, a.from_currency, a.to_currency,
       greatest(a.valid_from, b.valid_from) AS overlap_start,
       CASE WHEN a.valid_to IS NULL THEN b.valid_to WHEN b.valid_to IS NULL THEN a.valid_to
            ELSE least(a.valid_to, b.valid_to) END AS overlap_end
FROM fx_rates a JOIN fx_rates b
  ON a.from_currency = b.from_currency AND a.to_currency = b.to_currency AND a.rate_id < b.rate_id
WHERE (b.valid_to IS NULL OR a.valid_from <= b.valid_to) AND (a.valid_to IS NULL OR b.valid_from <= a.valid_to)

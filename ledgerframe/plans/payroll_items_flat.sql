SELECT b.batch_id, CAST(u.pos - 1 AS INTEGER) AS position, b.company_account_number,
       json_extract_string(u.elem, '$.iin') AS iin,
       json_extract_string(u.elem, '$.amount') AS amount_text,
       json_extract_string(u.elem, '$.description') AS description
FROM payroll_batches b,
     LATERAL (SELECT unnest(CAST(json(b.payments) AS JSON[])) AS elem,
                     generate_subscripts(CAST(json(b.payments) AS JSON[]), 1) AS pos) u

SELECT h.*,
       CASE WHEN length(h.iin) <> 12 THEN 'iin_length'
            WHEN (SELECT count(*) FROM holders o WHERE o.iin = h.iin) > 1 THEN 'iin_duplicate'
            WHEN h.status IS NOT NULL AND h.status NOT IN ('active', 'blocked', 'frozen') THEN 'bad_status'
       END AS rejected_rule
FROM holders h

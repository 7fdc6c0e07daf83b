SELECT customer_id,
       regexp_replace(iin, '\s', '', 'g') AS iin_clean,
       trim(regexp_replace(full_name, '\s+', ' ', 'g')) AS name_clean,
       lower(trim(email)) AS email_clean,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits,
       length(trim(regexp_replace(full_name, '\s+', ' ', 'g'))) AS name_length,
       coalesce(trim(regexp_replace(full_name, '\s+', ' ', 'g')), '') || ' <' || coalesce(lower(trim(email)), '') || '>'
         AS contact_card
FROM holders

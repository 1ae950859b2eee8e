SELECT contact_id,
       CASE WHEN instr(email, '@') > 0
            THEN nullif(lower(regexp_replace(substring(email, instr(email, '@') + 1), '^\s+|\s+$', '', 'g')), '')
       END AS domain
FROM raw_contacts

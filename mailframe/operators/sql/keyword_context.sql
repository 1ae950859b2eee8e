SELECT email_id,
       CAST(instr(lower(body), 'license') AS INTEGER) AS match_pos,
       substring(body, greatest(1, instr(lower(body), 'license') - 40), 160) AS context
FROM stored_emails
WHERE coalesce(contains(lower(subject), 'license'), false) OR coalesce(contains(lower(body), 'license'), false)

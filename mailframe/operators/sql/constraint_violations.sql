WITH
e_pk AS (SELECT email_id, count(*) c FROM stored_emails GROUP BY 1),
e_mid AS (SELECT message_id, count(*) c FROM stored_emails GROUP BY 1),
p_pk AS (SELECT person_id, count(*) c FROM stored_persons GROUP BY 1),
p_em AS (SELECT email, count(*) c FROM stored_persons GROUP BY 1),
d_pk AS (SELECT domain_id, count(*) c FROM stored_domains GROUP BY 1),
d_dm AS (SELECT domain, count(*) c FROM stored_domains GROUP BY 1),
r_pk AS (SELECT email_id, person_id, recipient_type, count(*) c FROM stored_recipients GROUP BY ALL)
SELECT 'emails_pk' AS rule, coalesce(sum(c) FILTER (WHERE email_id IS NULL OR c > 1), 0)::BIGINT AS violations FROM e_pk
UNION ALL SELECT 'emails_message_id_unique', coalesce(sum(c) FILTER (WHERE message_id IS NOT NULL AND c > 1), 0)::BIGINT FROM e_mid
UNION ALL SELECT 'persons_pk', coalesce(sum(c) FILTER (WHERE person_id IS NULL OR c > 1), 0)::BIGINT FROM p_pk
UNION ALL SELECT 'persons_email_unique', coalesce(sum(c) FILTER (WHERE email IS NULL OR c > 1), 0)::BIGINT FROM p_em
UNION ALL SELECT 'domains_pk', coalesce(sum(c) FILTER (WHERE domain_id IS NULL OR c > 1), 0)::BIGINT FROM d_pk
UNION ALL SELECT 'domains_domain_unique', coalesce(sum(c) FILTER (WHERE domain IS NULL OR c > 1), 0)::BIGINT FROM d_dm
UNION ALL SELECT 'recipients_not_null', count(*) FILTER (WHERE email_id IS NULL OR person_id IS NULL) FROM stored_recipients
UNION ALL SELECT 'recipients_pk', coalesce(sum(c) FILTER (WHERE c > 1), 0)::BIGINT FROM r_pk
UNION ALL SELECT 'recipients_type', count(*) FILTER (WHERE recipient_type IS NOT NULL AND recipient_type NOT IN ('to', 'cc', 'bcc')) FROM stored_recipients
UNION ALL SELECT 'emails_from_person_fk', count(*) FROM stored_emails e WHERE from_person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_persons p WHERE p.person_id = e.from_person_id)
UNION ALL SELECT 'emails_from_domain_fk', count(*) FROM stored_emails e WHERE from_domain_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_domains d WHERE d.domain_id = e.from_domain_id)
UNION ALL SELECT 'recipients_email_fk', count(*) FROM stored_recipients r WHERE email_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_emails e WHERE e.email_id = r.email_id)
UNION ALL SELECT 'recipients_person_fk', count(*) FROM stored_recipients r WHERE person_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_persons p WHERE p.person_id = r.person_id)
UNION ALL SELECT 'recipients_domain_fk', count(*) FROM stored_recipients r WHERE domain_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_domains d WHERE d.domain_id = r.domain_id)

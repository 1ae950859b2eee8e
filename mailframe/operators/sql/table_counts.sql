SELECT (SELECT count(*) FROM stored_emails) AS emails,
       (SELECT count(*) FROM stored_persons) AS persons,
       (SELECT count(*) FROM stored_domains) AS domains

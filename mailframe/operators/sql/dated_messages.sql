SELECT count(sent_utc) AS with_date FROM stored_emails

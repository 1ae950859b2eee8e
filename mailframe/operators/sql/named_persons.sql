SELECT count(*) FILTER (WHERE display_name IS NOT NULL AND display_name <> '') AS named_persons
FROM stored_persons

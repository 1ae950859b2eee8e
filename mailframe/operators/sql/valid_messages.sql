SELECT src_seq, file FROM mail_raw WHERE message IS NOT NULL

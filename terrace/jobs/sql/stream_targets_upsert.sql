-- Uses: raw_targets AS raw, documents, day_texts, days, newest_days
SELECT * FROM newest_days

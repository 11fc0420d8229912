-- The inserted query result over the whole feed.
SELECT seq, name, score, nationality FROM score_records

-- Ten speakers with the most distinct (path, speaker) lines.
WITH pairs AS (SELECT DISTINCT path, client_id FROM utterances),
per AS (SELECT client_id, count(*)::BIGINT AS lines FROM pairs GROUP BY client_id)
SELECT (row_number() OVER (ORDER BY lines DESC, client_id))::INTEGER AS rank, client_id, lines,
       round(lines / (SELECT count(*) FROM pairs), 9) AS share
FROM per ORDER BY lines DESC, client_id LIMIT 10

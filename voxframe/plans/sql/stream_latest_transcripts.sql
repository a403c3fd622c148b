-- The latest transcript per (run, path): latest decoded_at, then the largest transcript_id.
SELECT run_id, path, transcript_id, hypothesis, decoded_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, path ORDER BY decoded_at DESC, transcript_id DESC) AS rn
      FROM transcripts)
WHERE rn = 1

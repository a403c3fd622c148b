-- The latest transcript per (run, path) and how many distinct transcript ids the pair has seen.
SELECT run_id, path, transcript_id, hypothesis, decoded_at, versions
FROM (SELECT *,
             row_number() OVER (PARTITION BY run_id, path ORDER BY decoded_at DESC, transcript_id DESC) AS rn,
             count(DISTINCT transcript_id) OVER (PARTITION BY run_id, path)::BIGINT AS versions
      FROM transcripts)
WHERE rn = 1

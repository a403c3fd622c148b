-- The latest message per (run, path): latest emitted_at, then the largest emission_id.
SELECT run_id, path, emission_id, emitted_at, logits
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, path ORDER BY emitted_at DESC, emission_id DESC) AS rn
      FROM emissions)
WHERE rn = 1

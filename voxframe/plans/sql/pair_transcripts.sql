-- Each text run with every distinct dev/test path and its latest transcript.
WITH refs AS (
  SELECT path, arg_min(split, (line_no, split)) AS split, arg_min(sentence, (line_no, split)) AS reference
  FROM utterances WHERE split IN ('dev', 'test') GROUP BY path),
latest AS (
  SELECT run_id, path, arg_max(hypothesis, (decoded_at, transcript_id)) AS hypothesis
  FROM transcripts GROUP BY run_id, path),
runs AS (SELECT DISTINCT run_id FROM transcripts)
SELECT runs.run_id, refs.path, refs.split, refs.reference, latest.hypothesis,
       latest.run_id IS NULL AS missing
FROM runs CROSS JOIN refs
LEFT JOIN latest ON latest.run_id = runs.run_id AND latest.path = refs.path

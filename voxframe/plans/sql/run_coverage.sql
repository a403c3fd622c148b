-- Per run: expected manifest paths, how many were delivered, failed or empty, unexpected paths, redeliveries.
WITH runs AS (SELECT run_id, split, vocab_name IS NULL AS text_run FROM model_runs),
expected AS (
  SELECT DISTINCT r.run_id, u.path
  FROM runs r JOIN utterances u
    ON (NOT r.text_run AND u.split = r.split) OR (r.text_run AND u.split IN ('dev', 'test'))),
messages AS (
  SELECT e.run_id, e.path, e.emission_id AS msg_id, e.emitted_at AS msg_at,
         e.logits IS NULL AS failed, len(e.logits) = 0 AS empty
  FROM emissions e JOIN runs r ON r.run_id = e.run_id AND NOT r.text_run
  UNION ALL
  SELECT t.run_id, t.path, t.transcript_id, t.decoded_at, t.hypothesis IS NULL, t.hypothesis = ''
  FROM transcripts t JOIN runs r ON r.run_id = t.run_id AND r.text_run),
latest AS (
  SELECT run_id, path, arg_max(failed, (msg_at, msg_id)) AS failed, arg_max(empty, (msg_at, msg_id)) AS empty
  FROM messages GROUP BY run_id, path),
dups AS (SELECT run_id, count(*) - count(DISTINCT msg_id) AS duplicates FROM messages GROUP BY run_id)
SELECT r.run_id,
  (SELECT count(*) FROM expected x WHERE x.run_id = r.run_id)::BIGINT AS expected,
  (SELECT count(*) FROM expected x JOIN latest l USING (run_id, path) WHERE x.run_id = r.run_id)::BIGINT AS delivered,
  (SELECT count(*) FROM expected x JOIN latest l USING (run_id, path)
   WHERE x.run_id = r.run_id AND l.failed)::BIGINT AS failed,
  (SELECT count(*) FROM expected x JOIN latest l USING (run_id, path)
   WHERE x.run_id = r.run_id AND l.empty)::BIGINT AS empty,
  (SELECT count(*) FROM latest l WHERE l.run_id = r.run_id
   AND NOT EXISTS (SELECT 1 FROM expected x WHERE x.run_id = l.run_id AND x.path = l.path))::BIGINT AS unexpected,
  coalesce((SELECT duplicates FROM dups d WHERE d.run_id = r.run_id), 0)::BIGINT AS duplicates
FROM runs r

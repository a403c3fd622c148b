-- Word error rate of text runs per split after deleting , ? . ! - ; : " and lower-casing both texts.
WITH RECURSIVE refs AS (
  SELECT split, path, arg_min(sentence, line_no) AS reference
  FROM utterances WHERE split IN ('dev', 'test') GROUP BY split, path),
latest AS (
  SELECT run_id, path, arg_max(hypothesis, (decoded_at, transcript_id)) AS hypothesis
  FROM transcripts GROUP BY run_id, path),
pairs AS (
  SELECT runs.run_id, refs.path, refs.split, refs.reference, latest.hypothesis, latest.run_id IS NULL AS missing
  FROM (SELECT DISTINCT run_id FROM transcripts) runs CROSS JOIN refs
  LEFT JOIN latest ON latest.run_id = runs.run_id AND latest.path = refs.path),
words AS (
  SELECT run_id, split || ':' || path AS path, split, missing,
         regexp_extract_all(lower(translate(coalesce(reference, ''), ',?.!-;:"', '')), '[^\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+') AS r,
         regexp_extract_all(lower(translate(coalesce(hypothesis, ''), ',?.!-;:"', '')), '[^\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+') AS h FROM pairs),
dp(run_id, path, i, d) AS (
  SELECT run_id, path, 0, range(0, len(h) + 1) FROM words
  UNION ALL
  SELECT run_id, path, i, list_transform(range(0, len(u)), lambda j: j + list_min(u[1:j + 1]))
  FROM (SELECT dp.run_id, dp.path, dp.i + 1 AS i,
          list_transform(range(0, len(w.h) + 1), lambda j: CASE WHEN j = 0 THEN dp.i + 1
            ELSE least(dp.d[j + 1] + 1, dp.d[j] + CASE WHEN w.r[dp.i + 1] = w.h[j] THEN 0 ELSE 1 END) END - j) AS u
        FROM dp JOIN words w ON w.run_id = dp.run_id AND w.path = dp.path WHERE dp.i < len(w.r))),
scored AS (
  SELECT w.*, dp.d[len(w.h) + 1]::BIGINT AS errors, len(w.r)::BIGINT AS ref_words
  FROM words w JOIN dp ON dp.run_id = w.run_id AND dp.path = w.path AND dp.i = len(w.r))
SELECT run_id, split, count(*)::BIGINT AS utterances, count(*) FILTER (WHERE missing)::BIGINT AS missing,
       sum(errors)::BIGINT AS errors, sum(ref_words)::BIGINT AS ref_words,
       CASE WHEN sum(ref_words) = 0 THEN NULL ELSE sum(errors) / sum(ref_words) END AS wer
FROM scored GROUP BY run_id, split

-- Every pair of frame-scoring runs compared on the paths both scored with non-null frame scores.
WITH RECURSIVE vocab AS (
  SELECT vocab_name, list(token ORDER BY token_id) AS tokens,
         min(token_id) FILTER (WHERE token IN ('<pad>', '[PAD]')) AS pad_id,
         min(token_id) FILTER (WHERE token IN ('<unk>', '[UNK]')) AS unk_id,
         min(token_id) FILTER (WHERE token = '|') AS delim_id,
         min(token) FILTER (WHERE token IN ('<unk>', '[UNK]')) AS unk_text,
         vocab_name = 'upper' AS upper
  FROM model_tokens GROUP BY vocab_name),
runs AS (SELECT r.run_id, r.split, v.* FROM model_runs r JOIN vocab v USING (vocab_name)),
refs AS (
  SELECT split, path, arg_min(sentence, line_no) AS sentence, min(line_no) AS line_no,
         arg_min(age, line_no) AS age, arg_min(gender, line_no) AS gender, arg_min(accents, line_no) AS accents
  FROM utterances GROUP BY split, path),
latest AS (
  SELECT run_id, path, arg_max(logits, (emitted_at, emission_id)) AS logits
  FROM emissions GROUP BY run_id, path),
collapsed AS (
  SELECT run_id, path, logits IS NOT NULL AS has_logits, len(logits) AS frames,
         list_filter(ids, lambda x, i: i = 1 OR x <> ids[i - 1]) AS ids
  FROM (SELECT *, list_transform(logits, lambda f: list_position(f, list_max(f)) - 1) AS ids FROM latest)),
pairs AS (
  SELECT runs.run_id, runs.split, refs.path, refs.line_no, refs.sentence, refs.age, refs.gender, refs.accents,
         c.run_id IS NULL AS missing, coalesce(c.has_logits, false) AS has_logits, c.frames,
         runs.tokens, runs.unk_id, runs.delim_id,
         coalesce(trim(array_to_string(list_transform(list_filter(c.ids, lambda x: x <> runs.pad_id),
           lambda x: CASE WHEN runs.tokens[x + 1] = '|' THEN ' ' ELSE runs.tokens[x + 1] END), ''), ' '), '')
           AS hypothesis,
         regexp_extract_all(CASE WHEN runs.upper
                                 THEN upper(replace(translate(coalesce(refs.sentence, ''), ',?.!-;:"', ''), 'ß', 'SS'))
                                 ELSE lower(translate(coalesce(refs.sentence, ''), ',?.!-;:"', '')) END, '(?s).')
           AS ref_chars,
         array_to_string(list_transform(ref_chars,
           lambda ch: CASE WHEN ch IN (' ', '|') THEN ' '
                           WHEN list_contains(runs.tokens, ch) THEN ch ELSE runs.unk_text END), '') AS reference
  FROM runs JOIN refs ON refs.split = runs.split
  LEFT JOIN collapsed c ON c.run_id = runs.run_id AND c.path = refs.path),
words AS (
  SELECT run_id, split, path, has_logits, regexp_extract_all(reference, '[^\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+') AS r,
         regexp_extract_all(hypothesis, '[^\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+') AS h FROM pairs),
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
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*)::BIGINT AS common,
       count(*) FILTER (WHERE a.errors < b.errors)::BIGINT AS a_better,
       count(*) FILTER (WHERE a.errors > b.errors)::BIGINT AS b_better,
       count(*) FILTER (WHERE a.errors = b.errors)::BIGINT AS ties,
       sum(a.errors)::BIGINT AS errors_a, sum(b.errors)::BIGINT AS errors_b, sum(a.ref_words)::BIGINT AS ref_words_a
FROM scored a JOIN scored b ON a.path = b.path AND a.split = b.split AND a.run_id < b.run_id
WHERE a.has_logits AND b.has_logits
GROUP BY a.run_id, b.run_id

-- The first five scored pairs of each frame-scoring run by the reference line's position.
WITH vocab AS (
  SELECT vocab_name, list(token ORDER BY token_id) AS tokens,
         min(token_id) FILTER (WHERE token IN ('<pad>', '[PAD]')) AS pad_id,
         min(token) FILTER (WHERE token IN ('<unk>', '[UNK]')) AS unk_text,
         vocab_name = 'upper' AS upper
  FROM model_tokens GROUP BY vocab_name),
runs AS (SELECT r.run_id, r.split, v.* FROM model_runs r JOIN vocab v USING (vocab_name)),
refs AS (
  SELECT split, path, arg_min(sentence, line_no) AS sentence, min(line_no) AS line_no
  FROM utterances GROUP BY split, path),
latest AS (
  SELECT run_id, path, arg_max(logits, (emitted_at, emission_id)) AS logits
  FROM emissions GROUP BY run_id, path),
decoded AS (
  SELECT l.run_id, l.path,
         list_transform(l.logits, lambda f: list_position(f, list_max(f)) - 1) AS ids
  FROM latest l),
collapsed AS (
  SELECT run_id, path, list_filter(ids, lambda x, i: i = 1 OR x <> ids[i - 1]) AS ids FROM decoded),
pairs AS (
  SELECT runs.run_id, refs.path, refs.line_no, refs.sentence, c.run_id IS NULL AS missing,
         coalesce(trim(array_to_string(list_transform(list_filter(c.ids, lambda x: x <> runs.pad_id),
           lambda x: CASE WHEN runs.tokens[x + 1] = '|' THEN ' ' ELSE runs.tokens[x + 1] END), ''), ' '), '')
           AS hypothesis,
         array_to_string(list_transform(
           regexp_extract_all(CASE WHEN runs.upper
                                   THEN upper(replace(translate(coalesce(refs.sentence, ''), ',?.!-;:"', ''), 'ß', 'SS'))
                                   ELSE lower(translate(coalesce(refs.sentence, ''), ',?.!-;:"', '')) END, '(?s).'),
           lambda ch: CASE WHEN ch IN (' ', '|') THEN ' '
                           WHEN list_contains(runs.tokens, ch) THEN ch ELSE runs.unk_text END), '') AS reference
  FROM runs JOIN refs ON refs.split = runs.split
  LEFT JOIN collapsed c ON c.run_id = runs.run_id AND c.path = refs.path)
SELECT run_id, rank::INTEGER AS rank, path, hypothesis, reference
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no, path) AS rank FROM pairs)
WHERE rank <= 5

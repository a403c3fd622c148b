-- Scored pairs with scores whose frame count is below what CTC needs to align the label ids.
WITH vocab AS (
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
labelled AS (
  SELECT run_id, path, frames,
         list_transform(ref_chars, lambda ch: CASE WHEN ch IN (' ', '|') THEN delim_id
                                                   ELSE coalesce(list_position(tokens, ch) - 1, unk_id) END) AS labels
  FROM pairs WHERE has_logits),
needs AS (
  SELECT run_id, path, frames::INTEGER AS frames, len(labels)::INTEGER AS label_length,
         (len(labels) + len(list_filter(labels, lambda x, i: i > 1 AND x = labels[i - 1])))::INTEGER AS need
  FROM labelled)
SELECT * FROM needs WHERE frames < need

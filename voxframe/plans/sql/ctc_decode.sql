-- Greedy CTC text of each distinct emission: collapse repeats, drop the blank, map ids to tokens.
WITH vocab AS (
  SELECT vocab_name, list(token ORDER BY token_id) AS tokens,
         min(token_id) FILTER (WHERE token IN ('<pad>', '[PAD]')) AS pad_id
  FROM model_tokens GROUP BY vocab_name),
best AS (
  SELECT DISTINCT ON (emission_id) emission_id, run_id, path,
         list_transform(logits, lambda f: list_position(f, list_max(f)) - 1) AS ids
  FROM emissions),
collapsed AS (
  SELECT b.emission_id, b.run_id, b.path, v.tokens, v.pad_id,
         list_filter(b.ids, lambda x, i: i = 1 OR x <> b.ids[i - 1]) AS ids
  FROM best b JOIN model_runs r USING (run_id) JOIN vocab v ON v.vocab_name = r.vocab_name)
SELECT emission_id, run_id, path,
       trim(array_to_string(list_transform(list_filter(ids, lambda x: x <> pad_id),
            lambda x: CASE WHEN tokens[x + 1] = '|' THEN ' ' ELSE tokens[x + 1] END), ''), ' ') AS hypothesis
FROM collapsed

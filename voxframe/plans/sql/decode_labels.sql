-- Encoded `lower` labels turned back into text: pad dropped, | to a space, ends trimmed, repeats kept.
WITH vocab AS (
  SELECT list(token ORDER BY token_id) AS tokens,
         min(token_id) FILTER (WHERE token IN ('<unk>', '[UNK]')) AS unk_id,
         min(token_id) FILTER (WHERE token IN ('<pad>', '[PAD]')) AS pad_id
  FROM model_tokens WHERE vocab_name = 'lower'),
encoded AS (
  SELECT split, line_no, vocab.tokens, vocab.pad_id,
         list_transform(regexp_extract_all(replace(sentence, ' ', '|'), '(?s).'),
                        lambda ch: coalesce(list_position(vocab.tokens, ch) - 1, vocab.unk_id)) AS labels
  FROM utterances, vocab)
SELECT split, line_no,
       trim(array_to_string(list_transform(list_filter(labels, lambda x: x <> pad_id),
            lambda x: CASE WHEN tokens[x + 1] = '|' THEN ' ' ELSE tokens[x + 1] END), ''), ' ') AS reference
FROM encoded

-- Character ids of each sentence in the `lower` vocabulary: space becomes |, unknown characters the [UNK] id.
WITH vocab AS (
  SELECT list(token ORDER BY token_id) AS tokens,
         min(token_id) FILTER (WHERE token IN ('<unk>', '[UNK]')) AS unk_id
  FROM model_tokens WHERE vocab_name = 'lower')
SELECT split, line_no,
       list_transform(regexp_extract_all(replace(sentence, ' ', '|'), '(?s).'),
                      lambda ch: coalesce(list_position(vocab.tokens, ch) - 1, vocab.unk_id)::INTEGER) AS labels
FROM utterances, vocab

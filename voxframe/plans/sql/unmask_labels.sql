-- `lower` labels of every line padded per batch of 8 (train in a seeded md5 shuffle), with the padding as the pad id.
WITH vocab AS (
  SELECT list(token ORDER BY token_id) AS tokens,
         min(token_id) FILTER (WHERE token IN ('<unk>', '[UNK]')) AS unk_id,
         min(token_id) FILTER (WHERE token IN ('<pad>', '[PAD]')) AS pad_id
  FROM model_tokens WHERE vocab_name = 'lower'),
encoded AS (
  SELECT split, line_no, vocab.pad_id,
         list_transform(regexp_extract_all(replace(sentence, ' ', '|'), '(?s).'),
                        lambda ch: coalesce(list_position(vocab.tokens, ch) - 1, vocab.unk_id)) AS labels,
         (row_number() OVER (PARTITION BY split ORDER BY
            CASE WHEN split = 'train' THEN md5('42:0:' || split || ':' || line_no) ELSE '' END, line_no) - 1) // 8 AS batch
  FROM utterances, vocab),
batched AS (
  SELECT *, max(coalesce(len(labels), 0)) OVER (PARTITION BY split, batch) AS longest FROM encoded)
SELECT split, line_no,
       list_concat(coalesce(labels, []::INTEGER[]),
                   list_transform(range(longest - coalesce(len(labels), 0)), lambda i: pad_id))::INTEGER[]
         AS label_ids
FROM batched

-- Share of non-space sentence characters each model vocabulary cannot encode, per split.
WITH vocab AS (SELECT vocab_name, list(token) AS tokens FROM model_tokens GROUP BY vocab_name),
chars AS (
  SELECT split, ch, count(*) AS n
  FROM (SELECT split, unnest(regexp_extract_all(sentence, '(?s).')) AS ch FROM utterances
        WHERE sentence IS NOT NULL)
  WHERE ch <> ' ' GROUP BY split, ch)
SELECT v.vocab_name, c.split, sum(c.n)::BIGINT AS characters,
       sum(CASE WHEN list_contains(v.tokens, c.ch) THEN 0 ELSE c.n END)::BIGINT AS unknown,
       CASE WHEN sum(c.n) = 0 THEN NULL
            ELSE sum(CASE WHEN list_contains(v.tokens, c.ch) THEN 0 ELSE c.n END) / sum(c.n) END AS rate
FROM vocab v CROSS JOIN chars c
GROUP BY v.vocab_name, c.split

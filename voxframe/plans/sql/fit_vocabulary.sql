-- Train characters plus space, minus the delimiter, by code point; then |, [UNK] and [PAD].
WITH chars AS (
  SELECT DISTINCT unnest(regexp_extract_all(sentence, '(?s).')) AS token
  FROM utterances WHERE split = 'train' AND sentence IS NOT NULL
  UNION SELECT ' '),
alphabet AS (SELECT token, 0 AS grp, ord(token) AS pos FROM chars WHERE token <> '|'),
specials AS (SELECT * FROM (VALUES ('|', 1, 0), ('[UNK]', 1, 1), ('[PAD]', 1, 2)) s(token, grp, pos))
SELECT token, (row_number() OVER (ORDER BY grp, pos) - 1)::INTEGER AS id
FROM (SELECT * FROM alphabet UNION ALL SELECT * FROM specials)

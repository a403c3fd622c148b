-- Five lines per split with the smallest md5 of 'seed:split:line_no' (seed 42).
SELECT split, line_no, path, sentence
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY md5('42:' || split || ':' || line_no)) AS rn
      FROM utterances)
WHERE rn <= 5

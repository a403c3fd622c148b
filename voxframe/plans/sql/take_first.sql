-- First 500 train and 100 test lines by file position.
SELECT split, line_no, path, sentence
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY line_no) AS rn FROM utterances)
WHERE (split = 'train' AND rn <= 500) OR (split = 'test' AND rn <= 100)

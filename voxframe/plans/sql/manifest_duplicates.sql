-- Paths listed more than once, with distinct sentences (null counts as one value).
SELECT path, count(*)::BIGINT AS lines,
       (count(DISTINCT sentence) + max(CASE WHEN sentence IS NULL THEN 1 ELSE 0 END))::BIGINT AS sentences,
       (count(DISTINCT sentence) + max(CASE WHEN sentence IS NULL THEN 1 ELSE 0 END)) > 1 AS conflicting,
       arg_min(split, (line_no, split)) AS first_split, min(line_no) AS first_line
FROM utterances GROUP BY path HAVING count(*) >= 2

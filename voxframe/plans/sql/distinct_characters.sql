-- Code points of non-null train sentences with their counts, plus the space that joins two or more sentences.
WITH sentences AS (SELECT sentence FROM utterances WHERE split = 'train' AND sentence IS NOT NULL),
found AS (
  SELECT ch AS token, count(*)::BIGINT AS occurrences
  FROM (SELECT unnest(regexp_extract_all(sentence, '(?s).')) AS ch FROM sentences) GROUP BY ch),
joining AS (SELECT ' ' AS token, 0::BIGINT AS occurrences WHERE (SELECT count(*) FROM sentences) >= 2)
SELECT token, sum(occurrences)::BIGINT AS occurrences
FROM (SELECT * FROM found UNION ALL SELECT * FROM joining) GROUP BY token

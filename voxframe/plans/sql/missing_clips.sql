-- Distinct manifest paths whose resolved location matches no uploaded clip.
WITH lines AS (
  SELECT path, split,
         'file:' || CASE WHEN starts_with(path, '/') THEN path ELSE '/corpus/en/clips/' || path END AS clip_uri
  FROM utterances)
SELECT path, count(*)::BIGINT AS lines, list_sort(list_distinct(list(split))) AS splits
FROM lines
WHERE NOT EXISTS (SELECT 1 FROM clips WHERE clips.path = lines.clip_uri)
GROUP BY path

-- Uploaded clips that no manifest line resolves to.
WITH wanted AS (
  SELECT DISTINCT 'file:' || CASE WHEN starts_with(path, '/') THEN path ELSE '/corpus/en/clips/' || path END
         AS clip_uri
  FROM utterances)
SELECT path, length, modificationTime
FROM clips
WHERE NOT EXISTS (SELECT 1 FROM wanted WHERE wanted.clip_uri = clips.path)

-- Every manifest line with the bytes of the clip at its resolved location (null when none).
SELECT u.split, u.line_no, u.path, c.length, c.content
FROM utterances u
LEFT JOIN clips c
  ON c.path = 'file:' || CASE WHEN starts_with(u.path, '/') THEN u.path ELSE '/corpus/en/clips/' || u.path END

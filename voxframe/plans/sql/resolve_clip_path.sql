-- Full clip location of every manifest line.
SELECT split, line_no,
       CASE WHEN starts_with(path, '/') THEN path ELSE '/corpus/en/clips/' || path END AS clip_path
FROM utterances

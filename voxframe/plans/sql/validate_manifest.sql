-- Every manifest line with the first quarantine reason that applies (null when accepted).
WITH checked AS (
  SELECT u.split, u.line_no, u.path,
    CASE
      WHEN u.sentence IS NULL THEN 'null_sentence'
      WHEN regexp_matches(u.sentence,
           '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]*$')
        THEN 'blank_sentence'
      WHEN NOT regexp_matches(translate(u.sentence, ',?.!-;:"', ''), '\p{L}') THEN 'no_letters'
      WHEN EXISTS (SELECT 1 FROM utterances e WHERE e.split = u.split AND e.path = u.path
                   AND e.sentence = u.sentence AND e.line_no < u.line_no) THEN 'repeated_line'
      WHEN EXISTS (SELECT 1 FROM utterances e WHERE e.path = u.path
                   AND e.sentence IS DISTINCT FROM u.sentence AND e.line_no < u.line_no) THEN 'conflicting_label'
    END AS reason
  FROM utterances u)
SELECT split, line_no, path, reason IS NULL AS accepted, reason FROM checked

-- Train and test lines with their 0-based position in the split.
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY line_no) - 1)::BIGINT AS row_idx,
       line_no, path, sentence, client_id
FROM utterances WHERE split IN ('train', 'test')

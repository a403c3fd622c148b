-- Word error rate of the earliest checkpoint run over the first 100 test lines whose clip decodes;
-- lines are taken first and failures dropped after, repeated lines scored each time.
-- WAV headers are read in SQL: a recursive walk over the RIFF chunks of the hex-encoded bytes.
WITH RECURSIVE files AS (
  SELECT path, length, octet_length(content) AS n, hex(content) AS h FROM clips),
walk(path, off, fmt, ch, rate, bits, state, data_size) AS (
  SELECT path, 12, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, 'walk', NULL::BIGINT
  FROM files WHERE n >= 12 AND substr(h, 1, 8) = '52494646' AND substr(h, 17, 8) = '57415645'
  UNION ALL
  SELECT path, next_off, fmt, ch, rate, bits,
         CASE WHEN next_state = 'walk' AND next_off + 8 > n THEN 'undecodable' ELSE next_state END, data_size
  FROM (
    SELECT w.path, f.n,
      CASE WHEN c.id = '666D7420' THEN c.u16_0 ELSE w.fmt END AS fmt,
      CASE WHEN c.id = '666D7420' THEN c.u16_2 ELSE w.ch END AS ch,
      CASE WHEN c.id = '666D7420' THEN c.u32_4 ELSE w.rate END AS rate,
      CASE WHEN c.id = '666D7420' THEN c.u16_14 ELSE w.bits END AS bits,
      CASE
        WHEN c.id = '666D7420' AND (c.size < 16 OR c.body + 16 > f.n) THEN 'undecodable'
        WHEN c.id = '64617461' AND w.fmt IS NULL THEN 'undecodable'
        WHEN c.id = '64617461' AND (w.fmt <> 1 OR w.bits <> 16 OR w.ch NOT IN (1, 2) OR w.rate <= 0) THEN 'undecodable'
        WHEN c.id = '64617461' AND c.body + c.size > f.n THEN 'truncated'
        WHEN c.id = '64617461' THEN 'ok'
        ELSE 'walk' END AS next_state,
      CASE WHEN c.id = '64617461' THEN c.size END AS data_size,
      c.body + c.size + c.size % 2 AS next_off
    FROM walk w JOIN files f USING (path),
    LATERAL (
      SELECT substr(f.h, 2 * w.off + 1, 8) AS id, w.off + 8 AS body,
        ('0x' || substr(f.h, 2 * w.off + 15, 2) || substr(f.h, 2 * w.off + 13, 2)
              || substr(f.h, 2 * w.off + 11, 2) || substr(f.h, 2 * w.off + 9, 2))::BIGINT AS size,
        ('0x' || coalesce(nullif(substr(f.h, 2 * w.off + 19, 2), ''), '00') || coalesce(nullif(substr(f.h, 2 * w.off + 17, 2), ''), '00'))::BIGINT AS u16_0,
        ('0x' || coalesce(nullif(substr(f.h, 2 * w.off + 23, 2), ''), '00') || coalesce(nullif(substr(f.h, 2 * w.off + 21, 2), ''), '00'))::BIGINT AS u16_2,
        ('0x' || coalesce(nullif(substr(f.h, 2 * w.off + 31, 2), ''), '00') || coalesce(nullif(substr(f.h, 2 * w.off + 29, 2), ''), '00')
              || coalesce(nullif(substr(f.h, 2 * w.off + 27, 2), ''), '00') || coalesce(nullif(substr(f.h, 2 * w.off + 25, 2), ''), '00'))::BIGINT AS u32_4,
        ('0x' || coalesce(nullif(substr(f.h, 2 * w.off + 47, 2), ''), '00') || coalesce(nullif(substr(f.h, 2 * w.off + 45, 2), ''), '00'))::BIGINT AS u16_14
    ) c
    WHERE w.state = 'walk')),
header AS (
  SELECT f.path, f.length,
         CASE WHEN f.n = 0 THEN 'empty_file' WHEN w.state = 'ok' THEN NULL ELSE coalesce(w.state, 'undecodable') END
           AS error_code,
         CASE WHEN w.state = 'ok' THEN w.rate::INTEGER END AS sampling_rate,
         CASE WHEN w.state = 'ok' THEN w.ch::INTEGER END AS channels,
         CASE WHEN w.state = 'ok' THEN (w.data_size // 2) // w.ch END AS frames
  FROM files f LEFT JOIN (SELECT * FROM walk WHERE state <> 'walk') w USING (path)),
chosen AS (
  SELECT arg_min(run_id, (checkpoint_step, run_id)) AS run_id
  FROM model_runs WHERE vocab_name IS NOT NULL AND checkpoint_step IS NOT NULL),
taken AS (
  SELECT u.*, hd.path IS NOT NULL AND hd.error_code IS NULL AS ok
  FROM (SELECT * FROM utterances WHERE split = 'test' ORDER BY line_no LIMIT 100) u
  LEFT JOIN header hd
    ON hd.path = 'file:' || CASE WHEN starts_with(u.path, '/') THEN u.path ELSE '/corpus/en/clips/' || u.path END),
refs AS (
  SELECT split, path, sentence, line_no, NULL AS age, NULL AS gender, NULL AS accents FROM taken WHERE ok),
vocab AS (
  SELECT vocab_name, list(token ORDER BY token_id) AS tokens,
         min(token_id) FILTER (WHERE token IN ('<pad>', '[PAD]')) AS pad_id,
         min(token_id) FILTER (WHERE token IN ('<unk>', '[UNK]')) AS unk_id,
         min(token_id) FILTER (WHERE token = '|') AS delim_id,
         min(token) FILTER (WHERE token IN ('<unk>', '[UNK]')) AS unk_text,
         vocab_name = 'upper' AS upper
  FROM model_tokens GROUP BY vocab_name),
runs AS (SELECT r.run_id, r.split, v.* FROM model_runs r JOIN vocab v USING (vocab_name)),
latest AS (
  SELECT run_id, path, arg_max(logits, (emitted_at, emission_id)) AS logits
  FROM emissions GROUP BY run_id, path),
collapsed AS (
  SELECT run_id, path, logits IS NOT NULL AS has_logits, len(logits) AS frames,
         list_filter(ids, lambda x, i: i = 1 OR x <> ids[i - 1]) AS ids
  FROM (SELECT *, list_transform(logits, lambda f: list_position(f, list_max(f)) - 1) AS ids FROM latest)),
pairs AS (
  SELECT runs.run_id, runs.split, refs.path, refs.line_no, refs.sentence, refs.age, refs.gender, refs.accents,
         c.run_id IS NULL AS missing, coalesce(c.has_logits, false) AS has_logits, c.frames,
         runs.tokens, runs.unk_id, runs.delim_id,
         coalesce(trim(array_to_string(list_transform(list_filter(c.ids, lambda x: x <> runs.pad_id),
           lambda x: CASE WHEN runs.tokens[x + 1] = '|' THEN ' ' ELSE runs.tokens[x + 1] END), ''), ' '), '')
           AS hypothesis,
         regexp_extract_all(CASE WHEN runs.upper
                                 THEN upper(replace(translate(coalesce(refs.sentence, ''), ',?.!-;:"', ''), 'ß', 'SS'))
                                 ELSE lower(translate(coalesce(refs.sentence, ''), ',?.!-;:"', '')) END, '(?s).')
           AS ref_chars,
         array_to_string(list_transform(ref_chars,
           lambda ch: CASE WHEN ch IN (' ', '|') THEN ' '
                           WHEN list_contains(runs.tokens, ch) THEN ch ELSE runs.unk_text END), '') AS reference
  FROM runs JOIN refs ON refs.split = runs.split
  LEFT JOIN collapsed c ON c.run_id = runs.run_id AND c.path = refs.path),
words AS (
  SELECT p.run_id, p.path || ':' || p.line_no AS path, regexp_extract_all(p.reference, '[^\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+') AS r,
         regexp_extract_all(p.hypothesis, '[^\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+') AS h
  FROM pairs p JOIN chosen c ON c.run_id = p.run_id),
dp(run_id, path, i, d) AS (
  SELECT run_id, path, 0, range(0, len(h) + 1) FROM words
  UNION ALL
  SELECT run_id, path, i, list_transform(range(0, len(u)), lambda j: j + list_min(u[1:j + 1]))
  FROM (SELECT dp.run_id, dp.path, dp.i + 1 AS i,
          list_transform(range(0, len(w.h) + 1), lambda j: CASE WHEN j = 0 THEN dp.i + 1
            ELSE least(dp.d[j + 1] + 1, dp.d[j] + CASE WHEN w.r[dp.i + 1] = w.h[j] THEN 0 ELSE 1 END) END - j) AS u
        FROM dp JOIN words w ON w.run_id = dp.run_id AND w.path = dp.path WHERE dp.i < len(w.r))),
scored AS (
  SELECT w.*, dp.d[len(w.h) + 1]::BIGINT AS errors, len(w.r)::BIGINT AS ref_words
  FROM words w JOIN dp ON dp.run_id = w.run_id AND dp.path = w.path AND dp.i = len(w.r))
SELECT c.run_id, count(s.run_id)::BIGINT AS lines,
       (SELECT count(*) FROM taken WHERE NOT ok)::BIGINT AS dropped,
       sum(s.errors)::BIGINT AS errors, sum(s.ref_words)::BIGINT AS ref_words,
       CASE WHEN sum(s.ref_words) = 0 THEN NULL ELSE sum(s.errors) / sum(s.ref_words) END AS wer
FROM chosen c LEFT JOIN scored s ON s.run_id = c.run_id
GROUP BY c.run_id

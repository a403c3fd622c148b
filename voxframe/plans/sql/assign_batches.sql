-- Prepared examples in batches of 8: train in a seeded md5 shuffle, test in line order.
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
examples AS (
  SELECT u.split, u.line_no, u.sentence,
         CASE WHEN hd.sampling_rate = 16000 THEN hd.frames
              ELSE (hd.frames * 16000 + hd.sampling_rate - 1) // hd.sampling_rate END AS n_samples,
         len(regexp_extract_all(u.sentence, '(?s).')) AS n_chars
  FROM utterances u JOIN header hd ON hd.path = 'file:' || CASE WHEN starts_with(u.path, '/') THEN u.path ELSE '/corpus/en/clips/' || u.path END
  WHERE u.split IN ('train', 'test') AND hd.error_code IS NULL)
SELECT split, 0 AS epoch, line_no, (num // 8)::BIGINT AS batch, (num % 8)::INTEGER AS pos
FROM (SELECT *, row_number() OVER (
        PARTITION BY split
        ORDER BY CASE WHEN split = 'train' THEN md5('42:0:' || split || ':' || line_no) ELSE '' END, line_no) - 1 AS num
      FROM examples)

-- Linearly resampled 16 kHz mono clips scaled to zero mean and unit variance, each over its own
-- samples in double: (x - mean) / sqrt(population variance + 1e-7).
-- The WAV bytes are read in SQL: a recursive walk over the RIFF chunks of the hex-encoded file.
WITH RECURSIVE files AS (
  SELECT path, length, octet_length(content) AS n, hex(content) AS h FROM clips),
walk(path, off, fmt, ch, rate, bits, state, data_size, data_off) AS (
  SELECT path, 12, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, 'walk', NULL::BIGINT, NULL::BIGINT
  FROM files WHERE n >= 12 AND substr(h, 1, 8) = '52494646' AND substr(h, 17, 8) = '57415645'
  UNION ALL
  SELECT path, next_off, fmt, ch, rate, bits,
         CASE WHEN next_state = 'walk' AND next_off + 8 > n THEN 'undecodable' ELSE next_state END, data_size, data_off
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
      CASE WHEN c.id = '64617461' THEN c.body END AS data_off,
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
         CASE WHEN w.state = 'ok' THEN (w.data_size // 2) // w.ch END AS frames,
         CASE WHEN w.state = 'ok' THEN list_transform(regexp_extract_all(substr(f.h, 2 * w.data_off + 1, 4 * (w.data_size // 2)), '....'), lambda x: (('0x' || x[3:4] || x[1:2])::INTEGER + 32768) % 65536 - 32768) END AS pcm
  FROM files f LEFT JOIN (SELECT * FROM walk WHERE state <> 'walk') w USING (path)),
mono AS (
  SELECT path, sampling_rate AS rate,
         CASE WHEN channels = 2
              THEN list_transform(range(0, len(pcm) // 2), lambda i: (pcm[2 * i + 1] + pcm[2 * i + 2]) / 2.0)
              ELSE list_transform(pcm, lambda v: v::DOUBLE) END AS x
  FROM header WHERE error_code IS NULL),
sized AS (
  SELECT path, rate, x, len(x) AS n,
         CASE WHEN rate = 16000 THEN len(x) ELSE (len(x) * 16000 + rate - 1) // rate END AS m
  FROM mono),
resampled AS (
SELECT path,
       CASE WHEN rate = 16000 OR n = 0 THEN list_transform(x, lambda v: (v / 32768.0)::FLOAT)
            ELSE list_transform(range(0, m), lambda j:
              ((x[(j * rate) // 16000 + 1]
                + ((j * rate - ((j * rate) // 16000) * 16000) / 16000.0)
                  * (x[least((j * rate) // 16000 + 1, n - 1) + 1] - x[(j * rate) // 16000 + 1])) / 32768.0)::FLOAT)
       END AS samples,
       16000 AS sampling_rate, rate AS source_rate
FROM sized)
SELECT path,
       list_transform(samples, lambda v: ((v::DOUBLE - mean) / sd)::FLOAT) AS input_values
FROM (
  SELECT path, samples, mean,
         sqrt(coalesce(list_sum(list_transform(samples, lambda v: (v::DOUBLE - mean) * (v::DOUBLE - mean))), 0.0)
              / greatest(len(samples), 1) + 1e-7) AS sd
  FROM (SELECT path, samples,
               coalesce(list_sum(list_transform(samples, lambda v: v::DOUBLE)), 0.0) / greatest(len(samples), 1)
                 AS mean
        FROM resampled))

-- Five draws from the test split: draw d takes line (first 15 hex digits of md5('42:d')) mod m.
WITH lines AS (
  SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS num FROM utterances WHERE split = 'test'),
m AS (SELECT count(*) AS m FROM lines),
draws AS (
  SELECT d::INTEGER AS draw, ('0x' || substr(md5('42:' || d), 1, 15))::UBIGINT AS h FROM range(5) t(d))
SELECT draws.draw, lines.split, lines.line_no, lines.path, lines.sentence
FROM draws, m, lines
WHERE lines.num = (draws.h % m.m)::BIGINT

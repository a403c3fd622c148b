-- Speakers with lines in two or more splits, and how many of their paths appear in several splits.
WITH per_path AS (
  SELECT client_id, path, count(DISTINCT split) AS n_splits FROM utterances GROUP BY client_id, path),
shared AS (
  SELECT client_id, count(*) FILTER (WHERE n_splits >= 2) AS shared_paths FROM per_path GROUP BY client_id)
SELECT u.client_id, list_sort(list_distinct(list(u.split))) AS splits, count(*)::BIGINT AS lines,
       any_value(shared.shared_paths)::BIGINT AS shared_paths
FROM utterances u JOIN shared USING (client_id)
GROUP BY u.client_id
HAVING count(DISTINCT u.split) >= 2

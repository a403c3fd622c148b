-- Converted WAV names that two or more distinct manifest paths map to.
WITH named AS (
  SELECT DISTINCT path, replace(regexp_extract(path, '[^/]*$'), '.mp3', '.wav') AS wav_file FROM utterances)
SELECT wav_file, count(*)::BIGINT AS n_paths, list_sort(list(path)) AS paths
FROM named GROUP BY wav_file HAVING count(*) >= 2

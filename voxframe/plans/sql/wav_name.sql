-- Converted WAV name of each distinct manifest path.
SELECT path, replace(regexp_extract(path, '[^/]*$'), '.mp3', '.wav') AS wav_file
FROM (SELECT DISTINCT path FROM utterances)

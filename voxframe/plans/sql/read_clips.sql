-- Uploaded .wav and .mp3 files with the scheme and clip root removed from their path.
SELECT CASE WHEN starts_with(path, 'file:/corpus/en/clips/') THEN substr(path, length('file:/corpus/en/clips/') + 1)
            WHEN starts_with(path, 'file:') THEN substr(path, 6) ELSE path END AS rel_path,
       length, modificationTime AS modified_at, content
FROM clips
WHERE ends_with(path, '.wav') OR ends_with(path, '.mp3')

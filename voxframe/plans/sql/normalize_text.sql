-- Sentences with , ? . ! - ; : " deleted, then lower-cased.
SELECT split, line_no, lower(translate(sentence, ',?.!-;:"', '')) AS text FROM utterances

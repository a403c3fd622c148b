-- The `lower` model vocabulary as written and read back, with special tokens flagged.
SELECT token, token_id AS id,
       token IN ('|', '<unk>', '[UNK]', '<pad>', '[PAD]', '<s>', '</s>') AS is_special
FROM model_tokens WHERE vocab_name = 'lower'

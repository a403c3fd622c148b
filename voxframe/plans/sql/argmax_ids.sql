-- Index of the first highest score in every frame of each distinct emission.
SELECT DISTINCT ON (emission_id) emission_id,
       list_transform(logits, lambda f: (list_position(f, list_max(f)) - 1)::INTEGER) AS ids
FROM emissions

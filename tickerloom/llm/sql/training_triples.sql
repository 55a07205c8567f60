-- Positives and hard negatives for every fiftieth embedding.
WITH labelled AS (FROM embeddings) SELECT * FROM ({mined_triples})

-- The layout of the tables changes no row of the model table.
SELECT * FROM ({model_dataset})

-- Once the feed has been read, the streamed features are those of the batch job.
SELECT * FROM ({stock_features})

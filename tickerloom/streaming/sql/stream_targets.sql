-- Once the feed has been read, the streamed labels are those of the batch job.
SELECT * FROM ({stock_targets})

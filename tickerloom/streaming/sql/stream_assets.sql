-- Once the feed has been read, the streamed companies are those of the batch job.
SELECT * FROM ({load_assets})

-- uses: logged_jobs
SELECT log_file, dataset, min_size, combiner FROM runs

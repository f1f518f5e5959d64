-- uses: logged_jobs
SELECT * FROM updated_metrics

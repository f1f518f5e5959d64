-- uses: logged_jobs
SELECT * FROM logged_jobs

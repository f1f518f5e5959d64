-- uses: stored_graph
SELECT * FROM stored

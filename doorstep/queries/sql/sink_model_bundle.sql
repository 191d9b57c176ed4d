-- uses: mean_tables
SELECT * EXCLUDE (time_block) FROM mean_tables

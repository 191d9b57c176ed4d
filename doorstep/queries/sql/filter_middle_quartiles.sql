-- uses: quartile_label
SELECT * FROM quartile_label WHERE target_quartile IN ('Q2', 'Q3')

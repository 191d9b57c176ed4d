-- uses: local_hour
SELECT * FROM local_hour WHERE hour >= 16 OR hour <= 3

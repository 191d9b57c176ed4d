-- uses: filter_has_previous
SELECT * FROM filter_has_previous WHERE hour >= 16 OR hour <= 3

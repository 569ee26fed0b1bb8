SELECT year, quarter(entry_date)::INT AS quarter, count(*) AS line_count
FROM lines
GROUP BY ALL

WITH days AS (
    SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT year FROM lines)
)
SELECT
    strftime(day, '%Y%m%d')::INT AS date_key,
    day AS full_date,
    year(day)::INT AS year,
    month(day)::INT AS month,
    quarter(day)::INT AS quarter,
    monthname(day) AS month_name,
    dayname(day) AS day_name,
    (isodow(day) % 7)::INT AS day_of_week,
    isodow(day) > 5 AS is_weekend,
    'FY' || year(day) AS fiscal_year,
    'Q' || quarter(day) || '-' || year(day) AS fiscal_quarter,
    (SELECT count(*) FROM lines WHERE entry_date = day) AS line_count
FROM days

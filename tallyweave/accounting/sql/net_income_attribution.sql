WITH stakes AS (
    SELECT trim(entity_id, E' \t\r\n') AS entity_id, acquired_on, ownership_share::VARCHAR::DECIMAL(7, 6) AS stake
    FROM entity_ownership
),
yearly AS (
    SELECT
        'FY' || year AS fiscal_year,
        entity_id,
        coalesce(stake, 1) AS ownership_share,
        sum(revenue - cogs - opex)::DECIMAL(28, 2) AS net_income_usd,
        coalesce(sum(revenue - cogs - opex) FILTER (entry_date < acquired_on), 0)::DECIMAL(28, 2) AS pre_acquisition_usd
    FROM income LEFT JOIN stakes USING (entity_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (own), net_income_usd - pre_acquisition_usd - own AS outside_owners_usd, own AS group_usd
FROM (SELECT *, round((net_income_usd - pre_acquisition_usd) * ownership_share, 2) AS own FROM yearly)

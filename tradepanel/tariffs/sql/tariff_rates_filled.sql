-- uses: tariff_rates
WITH grid AS (
    SELECT reporter_iso, commodity_code, unnest(range(min(year), 2021))::INTEGER AS year
    FROM tariff_rates
    GROUP BY reporter_iso, commodity_code
)
SELECT g.year, g.reporter_iso, g.commodity_code, r.rate, r.year AS source_year,
       r.year < g.year AS is_filled
FROM grid g
ASOF JOIN tariff_rates r
  ON r.reporter_iso = g.reporter_iso AND r.commodity_code = g.commodity_code AND g.year >= r.year

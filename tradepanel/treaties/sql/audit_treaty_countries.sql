-- uses: treaty_panel, lower_case_country_codes, reporter_universe
WITH codes AS (
    SELECT country_iso, count(*) AS n_mentions
    FROM (SELECT unnest([country1, country2]) AS country_iso FROM treaty_panel)
    GROUP BY country_iso
)
SELECT 'country_codes' AS check_name, *
FROM codes ANTI JOIN lower_case_country_codes ON iso3_digit_alpha = country_iso
UNION ALL
SELECT 'trade_reporters', * FROM codes ANTI JOIN reporter_universe ON reporter_iso = country_iso

-- uses: partner_tariff_gaps
WITH RECURSIVE links AS (
    SELECT year, unnest([country_a, country_b]) AS country_iso,
           unnest([country_b, country_a]) AS other
    FROM partner_tariff_gaps
    WHERE equal_share >= 0.8
), reached (year, country_iso, origin) AS (
    SELECT year, country_iso, country_iso FROM links
    UNION
    SELECT year, other, origin FROM reached JOIN links USING (year, country_iso)
)
SELECT year, country_iso, min(origin) AS union_id,
       count(*) OVER (PARTITION BY year, min(origin)) AS union_size
FROM reached
GROUP BY year, country_iso

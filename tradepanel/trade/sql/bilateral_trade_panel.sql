-- uses: usable_trade_flows, treaty_sides
WITH imports AS (
    SELECT year, reporter_iso AS importer, partner_iso AS exporter,
           sum(trade_value_usd)::BIGINT AS reported_imports
    FROM usable_trade_flows WHERE aggregate_level = 0 AND trade_flow = 'import' GROUP BY ALL
), exports AS (
    SELECT year, partner_iso AS importer, reporter_iso AS exporter,
           sum(trade_value_usd)::BIGINT AS reported_exports
    FROM usable_trade_flows WHERE aggregate_level = 0 AND trade_flow = 'export' GROUP BY ALL
)
SELECT f.*, coalesce(reported_imports, reported_exports) AS trade_value, coalesce(s.rta, 0) AS rta
FROM (SELECT * FROM imports FULL JOIN exports USING (year, importer, exporter)) f
LEFT JOIN treaty_sides s ON s.year = f.year AND s.country_iso = importer AND s.other = exporter

-- uses: usable_trade_flows
WITH targets AS (
    SELECT hs02, list(DISTINCT hs12) AS codes
    FROM hs_concordance
    WHERE hs12 IS NOT NULL
    GROUP BY hs02
), shares AS (
    SELECT year, reporter_iso AS importer, partner_iso AS exporter,
           unnest(coalesce(codes, [NULL])) AS code,
           trade_value_usd / coalesce(len(codes), 1) AS share
    FROM usable_trade_flows LEFT JOIN targets ON hs02 = commodity_code
    WHERE aggregate_level = 6 AND trade_flow = 'import'
)
SELECT year, importer, exporter, code AS commodity_code, sum(share) AS import_value
FROM shares
GROUP BY ALL

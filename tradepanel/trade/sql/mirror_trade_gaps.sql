-- uses: bilateral_trade_panel
SELECT year, importer, count(*) AS n_flows,
       sum(f.reported_imports)::BIGINT AS reported_imports,
       sum(f.reported_exports)::BIGINT AS reported_exports,
       sum(abs(f.reported_imports - f.reported_exports))
           / nullif(sum(f.reported_imports + f.reported_exports), 0) AS gap_share
FROM bilateral_trade_panel f
WHERE f.reported_imports IS NOT NULL AND f.reported_exports IS NOT NULL
GROUP BY year, importer

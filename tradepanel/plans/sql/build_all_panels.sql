-- uses: treaty_panel, tariff_panel, audit_reporters
SELECT dataset, folder, count(*) AS n_rows
FROM (SELECT 'treaties' AS dataset, year::VARCHAR AS folder FROM treaty_panel
      UNION ALL SELECT 'tariffs', year || '/' || coalesce(reporter_iso, 'NULL') FROM tariff_panel
      UNION ALL SELECT 'audits', check_name FROM audit_reporters)
GROUP BY ALL

-- uses: audit_reporters, clean_tariffs
SELECT check_name, a.reporter_iso3, count(*) AS n_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM audit_reporters a JOIN clean_tariffs t ON t.reporter_iso3 IS NOT DISTINCT FROM a.reporter_iso3
GROUP BY ALL

SELECT reporter_iso, 'year=' || unnest(generate_series(min(year), max(year))) AS folder
FROM trade_flows
GROUP BY reporter_iso

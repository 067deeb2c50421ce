SELECT DISTINCT reporter_code, reporter_iso
FROM trade_flows
WHERE aggregate_level = 0 AND trade_flow = 'export' AND year BETWEEN 2002 AND 2020

SELECT * FROM trade_flows WHERE aggregate_level = 0 AND trade_flow = 'export'

SELECT DISTINCT * FROM trade_flows

-- The distinct, non-negative reports of trade between two different countries in 2002 to 2020.
SELECT DISTINCT * FROM trade_flows
WHERE year BETWEEN 2002 AND 2020 AND trade_value_usd >= 0 AND reporter_iso <> partner_iso

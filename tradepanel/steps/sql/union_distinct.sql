-- uses: tariff_panel
SELECT reporter_iso FROM trade_flows UNION SELECT reporter_iso FROM tariff_panel

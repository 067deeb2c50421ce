-- uses: tariff_rates
SELECT reporter_iso, commodity_code, year, rate FROM tariff_rates

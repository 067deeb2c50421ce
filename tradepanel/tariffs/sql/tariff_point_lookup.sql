SELECT * FROM tariff_lines WHERE reporter_iso_n = '784' AND product_code = '010310'

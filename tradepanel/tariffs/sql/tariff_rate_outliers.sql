-- uses: tariff_rates
WITH centred AS (
    SELECT *, median(rate) OVER series AS median_rate
    FROM tariff_rates
    WINDOW series AS (PARTITION BY reporter_iso, commodity_code)
    QUALIFY count(*) OVER series >= 5
), scaled AS (
    SELECT *, greatest(median(abs(rate - median_rate))
                           OVER (PARTITION BY reporter_iso, commodity_code), 1) AS spread
    FROM centred
)
SELECT year, reporter_iso, commodity_code, rate, median_rate, (rate - median_rate) / spread AS score
FROM scaled
WHERE abs(rate - median_rate) > 10 * spread + 1e-9

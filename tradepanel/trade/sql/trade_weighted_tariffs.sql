-- uses: gravity_table
SELECT year, importer, sum(g.import_value) AS import_value,
       coalesce(sum(g.import_value) FILTER (mfn_rate IS NOT NULL), 0) AS rated_value,
       sum(g.import_value * mfn_rate) / nullif(rated_value, 0) AS weighted_rate,
       sum(g.import_value * mfn_rate * (1 - rta)) / nullif(rated_value, 0) AS rate_after_treaties,
       sum(g.import_value * rta) / nullif(sum(g.import_value), 0) AS treaty_share
FROM gravity_table g
GROUP BY year, importer

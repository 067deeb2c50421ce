SELECT 'H0' AS nomen_code, hs92 AS product_code, hs12 AS hs12_product_code FROM hs_concordance
UNION SELECT 'H1', hs96, hs12 FROM hs_concordance
UNION SELECT 'H2', hs02, hs12 FROM hs_concordance
UNION SELECT 'H3', hs07, hs12 FROM hs_concordance
UNION SELECT 'H5', hs17, hs12 FROM hs_concordance

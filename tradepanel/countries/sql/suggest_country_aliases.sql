-- DuckDB counts edits in bytes, so X, which no folded name has, stands in for longer characters.
-- uses: unresolved_country_names, folded_country_names
WITH unresolved AS (
    SELECT country_name, trim(folded_name, ' ') AS spelling
    FROM unresolved_country_names JOIN folded_country_names ON name = country_name
), known AS (
    SELECT folded_name AS matched_name, country_iso, 'alias' AS source FROM country_aliases
    UNION ALL
    SELECT folded_name, country_iso, 'name'
    FROM country_names JOIN folded_country_names ON name = country_name_english
    WHERE country_iso IS NOT NULL
)
SELECT country_name, matched_name, country_iso, source,
       levenshtein(spelling, one_byte_each)::INTEGER AS distance
FROM unresolved
JOIN (SELECT *, regexp_replace(matched_name, '[^\x00-\x7F]', 'X', 'g') AS one_byte_each FROM known)
  ON levenshtein(spelling, one_byte_each) <= 2
WHERE spelling <> ''
QUALIFY row_number() OVER (PARTITION BY country_name
                           ORDER BY distance, source, matched_name, country_iso) = 1

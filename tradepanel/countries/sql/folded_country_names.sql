-- Every name of the treaty records and of the register, in lower-case ASCII.
SELECT name,
       regexp_replace(
           replace(replace(replace(
               translate(strip_accents(lower(name)), '’øđł', '''odl'),
               'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'),
           '[^\x00-\x7F]', '', 'g') AS folded_name
FROM (SELECT country1 AS name FROM treaty_dyads
      UNION SELECT country2 FROM treaty_dyads
      UNION SELECT country_name_english FROM country_names)

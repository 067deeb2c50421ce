-- uses: select_alias
SELECT * FROM select_alias WHERE COLUMNS(*) IS NOT NULL

WITH RECURSIVE on_path AS (
    SELECT path, unnest(['H0:' || hs92, 'H1:' || hs96, 'H2:' || hs02,
                         'H3:' || hs07, 'H4:' || hs12, 'H5:' || hs17]) AS member
    FROM (SELECT *, dense_rank() OVER (ORDER BY hs92, hs96, hs02, hs07, hs12, hs17) AS path
          FROM hs_concordance)
), links AS (
    SELECT DISTINCT a.member AS src, b.member AS dst
    FROM on_path a JOIN on_path b USING (path)
    WHERE a.member IS NOT NULL AND b.member IS NOT NULL
), reached (member, origin) AS (
    SELECT src, src FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = member WHERE origin < dst
)
SELECT left(member, 2) AS nomen_code, substr(member, 4) AS product_code, min(origin) AS family_id,
       count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY member

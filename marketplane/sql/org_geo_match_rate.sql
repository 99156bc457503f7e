-- Share of organisations whose address hash the city lookup knows, per country.
WITH m AS (
    SELECT o.country,
           EXISTS (SELECT 1 FROM places p WHERE p.kind = 'CITY'
                   AND p.geo_uid = md5(coalesce(o.country, '') || '~!~' || coalesce(o.state, '') || '~!~' || coalesce(o.city, ''))) AS hit
    FROM orgs o
)
SELECT country, count(*) AS n_orgs, count(*) FILTER (WHERE hit) AS n_matched,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS match_rate
FROM m GROUP BY country

-- Takes the best pair of free codes, one at a time.
WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, old_code, iata_code) AS place
    FROM all_code_pairs
),
taken(place, olds, news) AS (
    SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT min(p.place), list_append(t.olds, arg_min(p.old_code, p.place)),
           list_append(t.news, arg_min(p.iata_code, p.place))
    FROM taken t JOIN ordered p ON p.place > t.place
    WHERE NOT list_contains(t.olds, p.old_code) AND NOT list_contains(t.news, p.iata_code)
    GROUP BY t.olds, t.news
)
SELECT old_code, iata_code, score, containment, vol_sim FROM ordered JOIN taken USING (place)

-- uses: name_keys
WITH RECURSIVE seats AS (
    SELECT DISTINCT series_id, season, team, ascii_key
    FROM season_drivers
    JOIN name_keys ON name = driver_name
    WHERE team IS NOT NULL AND ascii_key <> ''
), links AS (
    SELECT a.series_id, a.team AS one, b.team AS other
    FROM seats a
    JOIN seats b ON b.series_id = a.series_id AND b.ascii_key = a.ascii_key AND b.season = a.season + 1
    GROUP BY a.series_id, a.season, a.team, b.team
    HAVING count(*) >= 2
), edges AS (
    SELECT series_id, one, other FROM links UNION SELECT series_id, other, one FROM links
), teams AS (
    SELECT series_id, team, min(season) AS first_season FROM season_drivers WHERE team IS NOT NULL GROUP BY ALL
), reach AS (
    SELECT series_id, team, team AS member FROM teams
    UNION
    SELECT r.series_id, r.team, e.other FROM reach r JOIN edges e ON e.series_id = r.series_id AND e.one = r.member
)
SELECT t.series_id, t.team, t.first_season,
       first(m.team ORDER BY m.first_season, m.team) AS lineage, count(*) AS lineage_size
FROM teams t
JOIN reach r ON r.series_id = t.series_id AND r.team = t.team
JOIN teams m ON m.series_id = r.series_id AND m.team = r.member
GROUP BY t.series_id, t.team, t.first_season

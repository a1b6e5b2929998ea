-- The one team of each driver in each season.
-- uses: build_season_rosters
SELECT series_id, season, driver_id, team AS roster_team
FROM build_season_rosters
QUALIFY row_number() OVER (PARTITION BY series_id, season, driver_id ORDER BY line_no DESC) = 1

-- uses: race_tracks
SELECT race_id, series_id, season, season_ord, track IS NOT NULL AS counts_agree, track
FROM race_tracks
WHERE season >= 2019

-- uses: resumed_seasons
-- A load plan: the seasons under way on 30 June 2026.
SELECT * FROM resumed_seasons WHERE season_code LIKE '%2025'

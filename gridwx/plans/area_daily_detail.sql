-- Daily dashboard rows of every area.
-- uses: area_detail
SELECT * FROM area_detail

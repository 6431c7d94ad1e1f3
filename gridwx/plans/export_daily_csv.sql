-- The CSV holds exactly the national daily dashboard rows.
-- uses: national_detail
SELECT * FROM national_detail

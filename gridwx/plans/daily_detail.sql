-- Daily dashboard rows of the national area over its whole history.
-- uses: national_detail
SELECT * FROM national_detail

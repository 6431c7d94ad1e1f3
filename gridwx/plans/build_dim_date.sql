-- Calendar dimension over the silver demand span.
-- uses: calendar
SELECT * FROM calendar

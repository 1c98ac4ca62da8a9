-- uses: key_versions
SELECT area, CAST(CAST(first_published AS DATE) - day AS INTEGER) AS lag
FROM key_versions

-- reads: admissible_listings
SELECT id, year, quarter, last_scraped, city, host_id, price,
       count(DISTINCT quarter || year) OVER (PARTITION BY id) AS periods
FROM admissible_listings
WHERE id IS NOT NULL AND quarter IN ('Q1', 'Q2', 'Q3', 'Q4')
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY year DESC, quarter DESC, last_scraped DESC NULLS LAST, city DESC,
             host_id DESC NULLS LAST, price DESC NULLS LAST) = 1

-- The raw rows that are not blocked, with null in place of NaN.
SELECT * REPLACE (
    if(isnan(host_listings_count), NULL, host_listings_count) AS host_listings_count,
    if(isnan(host_total_listings_count), NULL, host_total_listings_count)
        AS host_total_listings_count,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
    if(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
    if(isnan(beds), NULL, beds) AS beds,
    if(isnan(minimum_nights_avg_ntm), NULL, minimum_nights_avg_ntm) AS minimum_nights_avg_ntm,
    if(isnan(maximum_nights_avg_ntm), NULL, maximum_nights_avg_ntm) AS maximum_nights_avg_ntm,
    if(isnan(review_scores_rating), NULL, review_scores_rating) AS review_scores_rating,
    if(isnan(review_scores_accuracy), NULL, review_scores_accuracy) AS review_scores_accuracy,
    if(isnan(review_scores_cleanliness), NULL, review_scores_cleanliness)
        AS review_scores_cleanliness,
    if(isnan(review_scores_checkin), NULL, review_scores_checkin) AS review_scores_checkin,
    if(isnan(review_scores_communication), NULL, review_scores_communication)
        AS review_scores_communication,
    if(isnan(review_scores_location), NULL, review_scores_location) AS review_scores_location,
    if(isnan(review_scores_value), NULL, review_scores_value) AS review_scores_value,
    if(isnan(reviews_per_month), NULL, reviews_per_month) AS reviews_per_month
)
FROM listings_raw ANTI JOIN blocked_listings USING (id, city)

-- reads: candidate_features
SELECT * FROM candidate_features WHERE COLUMNS(*) IS NOT NULL

-- reads: request_matches
SELECT * EXCLUDE (page_offset, page_size)
FROM request_matches
WHERE position > page_offset AND position <= page_offset::BIGINT + page_size

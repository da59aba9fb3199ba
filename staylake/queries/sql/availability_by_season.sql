-- reads: stream_availability
SELECT * EXCLUDE (calendar_rows) FROM stream_availability

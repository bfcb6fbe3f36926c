SELECT DISTINCT ON (request_id) * FROM search_requests

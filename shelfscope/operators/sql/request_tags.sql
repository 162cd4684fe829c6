-- Every entry of every request's tag list.
SELECT request_id, generate_subscripts(tags, 1)::INT AS tag_position, unnest(tags) AS tag
FROM report_requests

-- uses: typed_tags=request_tags, decoded_tags
SELECT request_id, tag_position, tag, node_id FROM decoded_tags

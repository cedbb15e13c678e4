SELECT batch_id FROM record_batches WHERE NOT json_valid(body) OR json_type(CASE WHEN json_valid(body) THEN body END) <> 'ARRAY'

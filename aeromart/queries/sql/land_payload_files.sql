-- uses: payload_documents
SELECT p.* EXCLUDE (body), strlen(body) AS body_bytes, sha1(body) AS body_sha1,
       if(json_type(document) = 'ARRAY', json_array_length(document), NULL)::BIGINT AS element_count
FROM payloads p JOIN payload_documents USING (payload_id)

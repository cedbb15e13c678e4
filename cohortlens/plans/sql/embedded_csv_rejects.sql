-- Download payloads that cannot be decoded, with the reason.
WITH p AS (
    SELECT download_id, body, json_valid(body) AS ok_json,
        CASE WHEN json_valid(body) THEN
            list_filter(json_extract_string(body, '$.components[*].effects.download.content'), lambda x: x IS NOT NULL)[1]
        END AS content
    FROM portal_downloads
),
q AS (SELECT *, regexp_replace(content, '[\r\n]', '', 'g') AS b64 FROM p)
SELECT download_id,
    CASE WHEN NOT coalesce(ok_json, false) THEN 'body is not JSON'
         WHEN content IS NULL THEN 'no download content'
         ELSE 'invalid base64' END AS reason
FROM q
WHERE NOT coalesce(ok_json, false) OR content IS NULL
   OR NOT (regexp_matches(b64, '^[A-Za-z0-9+/]*={0,2}$') AND length(b64) % 4 = 0)

SELECT v.payload_id, v.series, v.endpoint, v.season, v.round,
    CASE WHEN json_valid(p.body) THEN p.body END AS body
FROM select_payloads v JOIN api_payloads p USING (payload_id)
WHERE v.verdict = 'current'

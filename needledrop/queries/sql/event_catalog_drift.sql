SELECT sent.track_id, listed.track_id IS NOT NULL AS in_catalog, count(*) AS event_count,
    count(listed.track_id) FILTER (sent.track_name IS DISTINCT FROM listed.track_name)
        AS name_diffs,
    count(listed.track_id) FILTER (sent.artist_name IS DISTINCT FROM listed.artist_name)
        AS artist_diffs,
    count(listed.track_id) FILTER (sent.album_title IS DISTINCT FROM listed.album_title)
        AS album_diffs,
    count(listed.track_id) FILTER (sent.track_length_ms IS DISTINCT FROM listed.track_length_ms)
        AS length_diffs,
    count(listed.track_id) FILTER (coalesce(
        abs(price_picos - (listed.unit_price * 100)::HUGEINT * 10000000000) >= 5000000000,
        sent.unit_price IS NOT NULL OR listed.unit_price IS NOT NULL
    )) AS price_diffs
FROM scored_interactions AS sent
LEFT JOIN playable AS listed ON listed.track_id = sent.track_id
WHERE sent.track_id IS NOT NULL
GROUP BY sent.track_id, listed.track_id
HAVING NOT in_catalog OR name_diffs + artist_diffs + album_diffs + length_diffs + price_diffs > 0

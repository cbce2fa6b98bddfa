WITH RECURSIVE reachable AS (
    SELECT artist_name, artist_name AS reached FROM artist_fans
    UNION
    SELECT reachable.artist_name, link.similar_artist
    FROM reachable JOIN fan_overlap AS link ON link.artist_name = reachable.reached
    WHERE 5 * shared_fans >= either_fans
)
SELECT artist_name, min(reached) AS scene, count(DISTINCT reached) AS scene_size
FROM reachable
GROUP BY artist_name

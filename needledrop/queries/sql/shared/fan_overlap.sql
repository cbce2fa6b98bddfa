SELECT one.artist_name, other.artist_name AS similar_artist, count(*) AS shared_fans,
    any_value(one.fans + other.fans) - count(*) AS either_fans
FROM artist_fans AS one
JOIN artist_fans AS other ON one.user_id = other.user_id AND one.artist_name <> other.artist_name
GROUP BY ALL
HAVING shared_fans >= 2

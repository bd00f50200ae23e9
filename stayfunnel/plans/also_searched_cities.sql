WITH seen AS (SELECT DISTINCT user_name, city_id FROM search_log
              WHERE user_name IS NOT NULL AND city_id IN (SELECT city_id FROM city_master)),
n AS (SELECT city_id, count(*) AS users FROM seen GROUP BY 1),
pairs AS (SELECT a.city_id, b.city_id AS other_city_id, count(*) AS shared_users
          FROM seen a JOIN seen b ON a.user_name = b.user_name AND a.city_id <> b.city_id GROUP BY 1, 2),
scored AS (SELECT p.*, p.shared_users / (x.users + y.users - p.shared_users) AS similarity
           FROM pairs p JOIN n x ON x.city_id = p.city_id JOIN n y ON y.city_id = p.other_city_id)
SELECT city_id, row_number() OVER (PARTITION BY city_id ORDER BY similarity DESC, other_city_id) AS rank,
       other_city_id, shared_users, similarity
FROM scored QUALIFY rank <= 5

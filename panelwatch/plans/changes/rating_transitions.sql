SELECT old.rating AS from_rating, new.rating AS to_rating, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY old.rating) AS share
FROM numbers old LEFT JOIN numbers new ON new.code = old.code AND new.ordinal = old.ordinal + 1
WHERE old.rating IS NOT NULL AND old.ordinal < (FROM newest)
GROUP BY old.rating, new.rating

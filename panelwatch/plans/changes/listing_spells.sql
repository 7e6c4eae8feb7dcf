WITH spells AS (
    SELECT code, min(target_date) AS first_date, max(target_date) AS last_date, count(*) AS n_snapshots,
           min(ordinal) AS first_ordinal, max(ordinal) AS last_ordinal
    FROM (SELECT *, ordinal - row_number() OVER (PARTITION BY code ORDER BY ordinal) AS run FROM panel)
    GROUP BY code, run
)
SELECT code, (row_number() OVER w)::INT AS spell, first_date, last_date, n_snapshots,
       CASE WHEN first_ordinal = 1 THEN 'initial' WHEN spell = 1 THEN 'new' ELSE 'back' END AS entry_kind,
       CASE WHEN last_ordinal = (FROM newest) THEN 'open'
            WHEN spell < count(*) OVER (PARTITION BY code) THEN 'pause'
            ELSE 'gone' END AS exit_kind,
       (first_ordinal - lag(last_ordinal) OVER w - 1)::BIGINT AS missed_before
FROM spells
WINDOW w AS (PARTITION BY code ORDER BY first_ordinal)

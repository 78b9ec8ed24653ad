-- Reference answer: per rater, deviation from the other raters of the same prompt and
-- agreement with their majority ready label (ties agree). Pairs up ratings of one prompt,
-- which is fine for checking small tables.
WITH r AS (SELECT * FROM human_ratings WHERE overall IS NOT NULL),
per AS (
  SELECT a.rating_id, a.rater_id, a.overall, a.ready,
         avg(b.overall) AS others_mean,
         sum(CASE WHEN b.ready THEN 1 ELSE 0 END) AS others_ready,
         count(*) AS others
  FROM r a JOIN r b ON a.prompt_id = b.prompt_id AND a.rater_id <> b.rater_id
  GROUP BY a.rating_id, a.rater_id, a.overall, a.ready
)
SELECT rater_id, count(*) AS ratings, avg(overall - others_mean) AS mean_dev,
       avg(CASE WHEN 2 * others_ready = others THEN 1.0
                WHEN (2 * others_ready > others) = ready THEN 1.0 ELSE 0.0 END) AS ready_agree
FROM per GROUP BY rater_id

-- Reference answer: per judge model and day, calls by outcome, retries and success rate.
WITH /*PARSED*/
SELECT judge_model, CAST(received_at AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'ok') AS ok, count(*) FILTER (WHERE outcome = 'transport') AS transport,
       count(*) FILTER (WHERE outcome = 'bad_envelope') AS bad_envelope, count(*) FILTER (WHERE outcome = 'no_text') AS no_text,
       count(*) FILTER (WHERE outcome = 'bad_json') AS bad_json, count(*) FILTER (WHERE attempt > 1) AS retries,
       (count(*) FILTER (WHERE outcome = 'ok')) / count(*) AS success_rate
FROM parsed GROUP BY ALL

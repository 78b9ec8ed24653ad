-- Reference answer: request keys none of whose stored attempts succeeded, with the last attempt's status.
WITH /*PARSED*/
SELECT request_key, judge_model, min(prompt_id) AS prompt_id, count(*) AS attempts,
       arg_max({'s': status, 'e': error}, (received_at, reply_id)).s AS last_status,
       arg_max({'s': status, 'e': error}, (received_at, reply_id)).e AS last_error
FROM parsed GROUP BY request_key, judge_model
HAVING count(*) FILTER (WHERE outcome = 'ok') = 0

-- Reference answer: the latest successful judge scorecard per prompt.
WITH /*PARSED*/
SELECT prompt_id, request_key, judge_model, clarity, context, specificity, efficiency, alignment, total, grade, grade_label, received_at
FROM parsed WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY attempt DESC, received_at DESC, reply_id DESC) = 1

-- Reference answer: outcome and sent values of every stored judge reply.
WITH /*PARSED*/
SELECT reply_id, prompt_id, outcome, total, grade, clarity, context, specificity, efficiency, alignment, n_issues FROM parsed

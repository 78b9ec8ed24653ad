-- Reference answer for the streamed reply parse: the batch parse of every reply.
WITH /*PARSED*/
SELECT reply_id, prompt_id, outcome, total, grade FROM parsed

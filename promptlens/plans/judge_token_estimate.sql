-- Reference answer: reported tokens and waste per successful judge reply, with implied wasted tokens.
WITH /*PARSED*/
SELECT reply_id, prompt_tokens, response_tokens, waste_pct,
       CAST(floor((prompt_tokens + response_tokens) * waste_pct / 100) AS BIGINT) AS wasted_tokens
FROM parsed WHERE outcome = 'ok'

-- Reference answer: readiness of each distinct non-blank prompt's rubric total.
WITH /*SCORECARDS*/
SELECT prompt_id, CAST(total AS INT) AS total, readiness FROM scorecards

-- The JSON object cut out of every distinct OCR transcript and model reply:
-- from the first '{' through the last '}', null when there is no such span;
-- valid when the span parses as one JSON object.
WITH replies AS (
    SELECT DISTINCT 'ocr' AS source, response_id AS id, reply FROM ocr_responses WHERE reply IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'model', reply_id, reply FROM model_replies WHERE reply IS NOT NULL
),
spans AS (
    SELECT source, id,
           CASE WHEN strpos(reply, '{') > 0
                 AND length(reply) - strpos(reverse(reply), '}') + 1 >= strpos(reply, '{')
                THEN substr(reply, strpos(reply, '{'),
                            length(reply) - strpos(reverse(reply), '}') + 2 - strpos(reply, '{'))
           END AS json
    FROM replies
)
SELECT source, id::BIGINT AS id, json,
       coalesce(json_type(CASE WHEN json_valid(json) THEN json END) = 'OBJECT', false) AS valid
FROM spans

-- Images whose final OCR outcome failed, per backend and error class: the
-- text before the first ':' of the final error, or 'invalid_reply' for a
-- successful transcript reply that holds no valid JSON object.
WITH attempts AS (
    SELECT DISTINCT ON (response_id) * FROM ocr_responses
),
final AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY image_path, backend
                                     ORDER BY (error IS NULL) DESC, received_at DESC, response_id DESC) AS rn
        FROM attempts
    ) WHERE rn = 1
),
spans AS (
    SELECT *,
           CASE WHEN strpos(reply, '{') > 0
                 AND length(reply) - strpos(reverse(reply), '}') + 1 >= strpos(reply, '{')
                THEN substr(reply, strpos(reply, '{'),
                            length(reply) - strpos(reverse(reply), '}') + 2 - strpos(reply, '{'))
           END AS span
    FROM final
),
classed AS (
    SELECT backend, image_path,
           CASE WHEN error IS NOT NULL
                    THEN trim(split_part(error, ':', 1))
                WHEN backend = 'multimodal'
                     AND coalesce(json_type(CASE WHEN json_valid(span) THEN span END) <> 'OBJECT', true)
                    THEN 'invalid_reply'
           END AS error_class
    FROM spans
)
SELECT backend, error_class, count(DISTINCT image_path)::BIGINT AS receipts
FROM classed
WHERE error_class IS NOT NULL
GROUP BY backend, error_class

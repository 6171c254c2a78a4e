-- Attempts, failures and distinct images per UTC hour and backend.
WITH attempts AS (
    SELECT DISTINCT ON (response_id) response_id, image_path, backend, received_at, error
    FROM ocr_responses
)
SELECT date_trunc('hour', received_at) AS hour, backend,
       count(*)::BIGINT AS attempts, count(error)::BIGINT AS failures,
       count(DISTINCT image_path)::BIGINT AS images
FROM attempts
GROUP BY ALL

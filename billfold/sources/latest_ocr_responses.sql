-- Current outcome per image and backend from the OCR attempt log.
WITH attempts AS (
    SELECT DISTINCT ON (response_id) response_id, image_path, backend, received_at, error
    FROM ocr_responses
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY image_path, backend
                              ORDER BY (error IS NULL) DESC, received_at DESC, response_id DESC) AS rn,
           count(*) OVER (PARTITION BY image_path, backend) AS attempts,
           count(error) OVER (PARTITION BY image_path, backend) AS failed_attempts
    FROM attempts
)
SELECT image_path, backend, response_id, received_at,
       CASE WHEN error IS NULL THEN 'ok' ELSE 'failed' END AS status,
       error, attempts::BIGINT AS attempts, failed_attempts::BIGINT AS failed_attempts
FROM ranked
WHERE rn = 1

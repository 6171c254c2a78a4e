-- Latest usable reply per image, mode and task from the model call log.
WITH calls AS (
    SELECT DISTINCT ON (reply_id) reply_id, image_path, mode, task, received_at, reply
    FROM model_replies
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY image_path, mode, task
                              ORDER BY (reply IS NOT NULL) DESC, received_at DESC, reply_id DESC) AS rn,
           count(*) OVER (PARTITION BY image_path, mode, task) AS calls,
           count(*) FILTER (WHERE reply IS NULL) OVER (PARTITION BY image_path, mode, task) AS failed
    FROM calls
)
SELECT image_path, mode, task,
       CASE WHEN reply IS NOT NULL THEN reply_id END AS reply_id,
       reply, calls::BIGINT AS calls, failed::BIGINT AS failed
FROM ranked
WHERE rn = 1

-- Latest model reply per image, mode and task, counted by how the merges
-- treat it: failed_call (no reply), no_json (no '{'...'}' span or not one
-- JSON object), rejected (a correction payload that fails validation) or
-- usable.  A valid correction has string-or-null field values and, if
-- present, a list of note objects with string field_name and reason and
-- string-or-null original_value and corrected_value.
WITH calls AS (
    SELECT DISTINCT ON (reply_id) reply_id, image_path, mode, task, received_at, reply
    FROM model_replies
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY image_path, mode, task
                                     ORDER BY (reply IS NOT NULL) DESC, received_at DESC, reply_id DESC) AS rn
        FROM calls
    ) WHERE rn = 1
),
spans AS (
    SELECT mode, task, reply,
           CASE WHEN strpos(reply, '{') > 0
                 AND length(reply) - strpos(reverse(reply), '}') + 1 >= strpos(reply, '{')
                THEN substr(reply, strpos(reply, '{'),
                            length(reply) - strpos(reverse(reply), '}') + 2 - strpos(reply, '{'))
           END AS span
    FROM latest
),
objects AS (
    SELECT mode, task, reply,
           CASE WHEN json_valid(span) AND json_type(CASE WHEN json_valid(span) THEN span END) = 'OBJECT'
                THEN span::JSON END AS j
    FROM spans
),
checked AS (
    SELECT mode, task, reply, j,
           list_bool_and(list_transform(
               ['vendor_name', 'receipt_number', 'date', 'time', 'total', 'subtotal', 'tax', 'address'],
               lambda f: coalesce(json_type(j, '$.' || f) IN ('VARCHAR', 'NULL'), true)))
           AND (json_type(j, '$.correction_notes') IS NULL
                OR (json_type(j, '$.correction_notes') = 'ARRAY'
                    AND coalesce(list_bool_and(list_transform(
                        CAST(json_extract(j, '$.correction_notes') AS JSON[]),
                        lambda e: json_type(e) = 'OBJECT'
                            AND coalesce(json_type(e, '$.field_name') = 'VARCHAR', false)
                            AND coalesce(json_type(e, '$.reason') = 'VARCHAR', false)
                            AND coalesce(json_type(e, '$.original_value') IN ('VARCHAR', 'NULL'), true)
                            AND coalesce(json_type(e, '$.corrected_value') IN ('VARCHAR', 'NULL'), true))), true)))
           AS valid_correction
    FROM objects
)
SELECT mode, task,
       CASE WHEN reply IS NULL THEN 'failed_call'
            WHEN j IS NULL THEN 'no_json'
            WHEN task = 'correction' AND NOT coalesce(valid_correction, false) THEN 'rejected'
            ELSE 'usable'
       END AS outcome,
       count(*)::BIGINT AS pairs
FROM checked
GROUP BY ALL

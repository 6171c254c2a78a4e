-- Receipt images of the test split with stem, format and readability.
WITH f AS (
    SELECT image_path, length, content,
           regexp_extract(image_path, '[^/]*$', 0) AS name,
           lower(regexp_extract(regexp_extract(image_path, '[^/]*$', 0), '^.+\.([^.]*)$', 1)) AS ext
    FROM image_files
    WHERE starts_with(image_path, 'test/img/')
)
SELECT image_path AS receipt_id, image_path, 'test' AS split,
       regexp_extract(name, '^(.+?)(\.[^.]*)?$', 1) AS stem,
       CASE WHEN ext = 'jpg' THEN 'jpeg' ELSE ext END AS format,
       length, octet_length(content) > 0 AS readable
FROM f
WHERE ext IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff')
